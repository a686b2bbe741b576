"""Issuing: tariffs, roster, directories, entitlements, funding instructions,
policies and voucher payloads for a school year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino import config
from cedolino.functions.policy_text import parse_policy, policy_path, render_policy
from cedolino.operators import issuing as ops
from cedolino.operators.numbering import assign_accounts as number_assign
from cedolino.operators.parties import council, merchant_addresses
from cedolino.operators.vouchers import voucher_payloads
from cedolino.session import run_dir
from cedolino.sources.sinks import write_csv, write_texts
from cedolino.sources.tables import Tables


def load_tariffs(spark: SparkSession, tables: str) -> DataFrame:
    """One current grant per school year and grade, in exact micro-units."""
    return ops.current_tariffs(Tables(spark, tables).tariffs)


def load_roster(spark: SparkSession, tables: str) -> DataFrame:
    """One listing per student and year (last line wins), with first line and line count."""
    return ops.current_roster(Tables(spark, tables).roster)


def count_students(spark: SparkSession, tables: str) -> DataFrame:
    """Students to provision per school year: distinct students, lines, students listed twice or more."""
    per_student = Tables(spark, tables).roster.groupBy("school_year", "student_id").agg(F.count(F.lit(1)).alias("n"))
    return per_student.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("n").alias("lines"),
        F.count(F.when(F.col("n") > 1, True)).alias("repeated"),
    )


DIRECTORY_COLUMNS = ("student_id", "address", "line_no", "created_at", "superseded")


def student_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Current address per student (last line wins) and how many older addresses it replaced."""
    lines = Tables(spark, tables).student_accounts
    return directory_from_lines(lines).select(*DIRECTORY_COLUMNS)


def directory_from_lines(lines: DataFrame) -> DataFrame:
    """Build the directory from address lines, keeping each student's distinct addresses.

    Grouping first by (student, address) keeps each student's group small
    before the per-student step; repeated identical lines change nothing.
    The ``addresses`` column (a student's distinct addresses, a handful at
    most) is what makes a later upsert exact.
    """
    per_address = lines.groupBy("student_id", "address").agg(
        F.max_by(F.struct("line_no", "created_at"), "line_no").alias("l")
    )
    return per_address.groupBy("student_id").agg(
        F.max_by(F.struct("address", "l.line_no", "l.created_at"), "l.line_no").alias("c"),
        F.array_sort(F.collect_list("address")).alias("addresses"),
    ).select(
        "student_id",
        F.col("c.address").alias("address"),
        F.col("c.line_no").alias("line_no"),
        F.col("c.created_at").alias("created_at"),
        (F.size("addresses") - 1).cast("bigint").alias("superseded"),
        "addresses",
    )


def upsert_directory(directory: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge directory rows by student: the row with the greater ``line_no`` wins.

    Both sides come from ``directory_from_lines`` (or earlier upserts); their
    address sets are united, so the result equals building from all lines at
    once.
    """
    both = directory.unionByName(updates)
    agg = both.groupBy("student_id").agg(
        F.max_by(F.struct("address", "line_no", "created_at"), "line_no").alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("addresses")))).alias("addresses"),
    )
    return agg.select(
        "student_id",
        F.col("w.address").alias("address"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.created_at").alias("created_at"),
        (F.size("addresses") - 1).cast("bigint").alias("superseded"),
        "addresses",
    )


def upsert_directory_table(spark: SparkSession, path: str, new_lines: DataFrame, version: int) -> DataFrame:
    """Upsert new address lines into the directory table stored as ``<path>/version=<n>/``.

    Version ``n`` is built from the latest version below it, so rerunning a
    version after a stop writes the same rows again.  Returns the directory.
    """
    from cedolino.streaming.incremental import is_directory

    updates = directory_from_lines(new_lines)
    if is_directory(spark, path):
        stored = spark.read.parquet(path).where(F.col("version") < version)
        latest = stored.agg(F.max("version")).first()[0]
        current = stored.where(F.col("version") == latest).drop("version") if latest is not None else None
    else:
        current = None
    merged = updates if current is None else upsert_directory(current.select(*updates.columns), updates)
    merged.write.mode("overwrite").parquet(f"{path}/version={version}")
    return spark.read.parquet(f"{path}/version={version}").select(*DIRECTORY_COLUMNS)


def write_student_directory(directory: DataFrame, path: str) -> None:
    """Publish the public columns only: student_id and address."""
    write_csv(directory, path, ("student_id", "address"))


def merchant_directory(spark: SparkSession, tables: str) -> DataFrame:
    """One row per bookshop address from its latest listing, with the listing count.

    Ties on ``listed_at`` go to the greatest shop name, then city (nulls lowest).
    """
    m = Tables(spark, tables).merchants.where(F.col("address").isNotNull())
    latest = F.max_by(
        F.struct("shop_name", "city", "listed_at"), F.struct("listed_at", "shop_name", "city")
    ).alias("m")
    return m.groupBy("address").agg(latest, F.count(F.lit(1)).alias("listings")).select(
        "address", "m.shop_name", "m.city", "m.listed_at", "listings"
    )


def write_merchant_directory(directory: DataFrame, path: str) -> None:
    """Publish the approved addresses as CSV with a header."""
    write_csv(directory, path, ("address",))


def entitlements(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Each distinct student on the year's roster with address, grant and status."""
    t = Tables(spark, tables)
    return ops.entitlements(t.roster, t.tariffs, t.student_accounts, school_year)


def council_address(t: Tables) -> Column:
    """The council's address as a scalar (the smallest, should funding use several)."""
    return council(t.submissions).agg(F.min("address")).scalar()


def student_transfers(entitled: DataFrame, t: Tables) -> DataFrame:
    """Funding instructions for the entitlements with status ``ok``."""
    return entitled.where(F.col("status") == "ok").select(
        "student_id",
        "school_code",
        council_address(t).alias("sender"),
        F.col("address").alias("receiver"),
        (F.col("cap") + F.lit(config.FUNDING_EXTRA)).alias("amount"),
        F.lit(config.FLAT_FEE).cast("bigint").alias("fee"),
    )


def student_funding(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """One transfer instruction per entitled student: grant + 110,000 reserve and fee allowance."""
    return student_transfers(entitlements(spark, tables, school_year), Tables(spark, tables))


def merchant_funding(spark: SparkSession, tables: str) -> DataFrame:
    """One 110,000 activation transfer from the council to every approved bookshop."""
    t = Tables(spark, tables)
    shops = merchant_addresses(t.merchants).withColumnRenamed("address", "receiver")
    return shops.select(
        council_address(t).alias("sender"),
        "receiver",
        F.lit(config.MERCHANT_ACTIVATION).cast("bigint").alias("amount"),
        F.lit(config.FLAT_FEE).cast("bigint").alias("fee"),
    )


def funding_requirement(
    spark: SparkSession, tables: str, available: int = 0, school_year: int = config.SCHOOL_YEAR
) -> DataFrame:
    """Does the council's balance cover every funding transfer and its fee?"""
    students = student_funding(spark, tables, school_year).select("amount", "fee")
    shops = merchant_funding(spark, tables).select("amount", "fee")
    total = students.unionByName(shops).agg(
        F.count(F.lit(1)).alias("instructions"),
        F.coalesce(F.sum(F.col("amount") + F.col("fee")), F.lit(0)).cast("bigint").alias("required"),
    )
    return total.select(
        "instructions",
        "required",
        F.lit(available).cast("bigint").alias("available"),
        F.greatest(F.col("required") - F.lit(available), F.lit(0)).cast("bigint").alias("shortfall"),
    )


def attach_merchants(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Policy parameters per entitled student: address, all approved bookshops, grant as cap.

    The bookshop list is one sorted array shared by every row; it is built
    once from the merchant dimension as a scalar subquery.
    """
    return with_merchants(entitlements(spark, tables, school_year), Tables(spark, tables))


def with_merchants(entitled: DataFrame, t: Tables) -> DataFrame:
    """Policy parameters for the entitlements with status ``ok``."""
    return with_approved_shops(entitled.where(F.col("status") == "ok"), t)


def with_approved_shops(vouchers: DataFrame, t: Tables) -> DataFrame:
    """``address`` and ``cap`` of ``vouchers``, with all approved bookshops as ``receivers``.

    This makes long rows of short ones, so they are dealt over all tasks before.
    """
    tasks = 2 * vouchers.sparkSession.sparkContext.defaultParallelism
    return vouchers.select("address", "cap").repartition(tasks, "address").select("address", approved_shops(t).alias("receivers"), "cap")


def approved_shops(t: Tables) -> Column:
    """The sorted addresses of all approved bookshops, as a scalar."""
    return merchant_addresses(t.merchants).agg(F.array_sort(F.collect_list("address"))).scalar()


def render_policies(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Spending-program text per voucher address from its policy parameters, stored as one table in the work folder."""
    params = attach_merchants(spark, tables, school_year)
    texts = params.select("address", render_policy(F.col("address"), F.col("receivers"), F.col("cap")).alias("body"))
    path = run_dir(spark, "policies")
    write_texts(texts, path)
    return spark.read.schema(texts.schema).parquet(path)


def issue_vouchers(spark: SparkSession, tables: str) -> DataFrame:
    """Scannable payload per voucher address from its current signed program."""
    return voucher_payloads(Tables(spark, tables).signed_programs)


def assign_accounts(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Entitled students without an account, each with the next free address of the supplied pool.

    Students come in the order in which the roster first lists them, addresses in that of the pool.
    An address that any student has or had is not free.  Students for whom none is left have a null
    ``address``.
    """
    t = Tables(spark, tables)
    first = ops.current_roster(t.roster.where(F.col("school_year") == school_year)).select("student_id", "first_line")
    waiting = entitlements(spark, tables, school_year).where(F.col("status") == "no_account").select("student_id").join(first, "student_id")
    pool = t.address_pool.where(F.col("address").isNotNull()).groupBy("address").agg(F.min("line_no").alias("line_no"))
    free = pool.join(t.student_accounts.select("address").distinct(), "address", "left_anti")
    return number_assign(waiting, free, ["first_line"], ["line_no"]).select("student_id", "position", "address")


def add_assigned_accounts(spark: SparkSession, assigned: DataFrame, directory: str, version: int, after: int) -> DataFrame:
    """Add newly assigned addresses to the stored student directory, as lines after line ``after``.

    Returns the directory.  Students left without an address are those whose ``address`` is null in
    ``assigned``.
    """
    lines = assigned.where(F.col("address").isNotNull()).select(
        (F.col("position") + after).alias("line_no"), "student_id", "address", F.current_timestamp().alias("created_at")
    )
    return upsert_directory_table(spark, directory, lines, version)


def issue_programme(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Per-student outcome of the issuing run: status, funding amount and voucher state."""
    return outcomes(entitlements(spark, tables, school_year), Tables(spark, tables))


def outcomes(entitled: DataFrame, t: Tables) -> DataFrame:
    """What the issuing run gives each student of ``entitled``."""
    vouchers = voucher_payloads(t.signed_programs).select("address", F.col("status").alias("voucher_status"))
    ok = F.col("status") == "ok"
    return entitled.join(vouchers, "address", "left").select(
        "student_id",
        "address",
        "status",
        F.when(ok, F.col("cap") + F.lit(config.FUNDING_EXTRA)).alias("funding_amount"),
        F.when(ok, F.coalesce(F.col("voucher_status"), F.lit("none"))).alias("voucher"),
    )


def run_issuing(spark: SparkSession, tables: str, out: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Write every issuing output under ``out`` and return the per-student outcome.

    Outputs (each overwritten as a whole, so a rerun after a stop leaves no
    duplicates): ``entitlements`` and the funding instruction tables as
    Parquet, ``student_directory.csv`` and ``merchant_directory.csv`` with
    public columns only, ``policies`` (text keyed by address) and
    ``vouchers`` (payload keyed by address).  Entitlements are worked out once;
    all later outputs read the written ones.  Students who share an address share
    one policy, with the greatest of their grants as cap.
    """
    t = Tables(spark, tables)
    found = entitlements(spark, tables, school_year)
    found.write.mode("overwrite").parquet(f"{out}/entitlements")
    entitled = spark.read.schema(found.schema).parquet(f"{out}/entitlements")
    write_student_directory(directory_from_lines(t.student_accounts), f"{out}/student_directory.csv")
    write_merchant_directory(merchant_directory(spark, tables), f"{out}/merchant_directory.csv")
    caps = entitled.groupBy("address", "status").agg(F.max("cap").alias("cap"))
    policies = with_merchants(caps, t).select("address", render_policy(F.col("address"), F.col("receivers"), F.col("cap")).alias("body"), policy_path(F.col("address")).alias("path"))
    write_texts(policies, f"{out}/policies")
    student_transfers(entitled, t).write.mode("overwrite").parquet(f"{out}/student_funding")
    merchant_funding(spark, tables).write.mode("overwrite").parquet(f"{out}/merchant_funding")
    issue_vouchers(spark, tables).write.mode("overwrite").parquet(f"{out}/vouchers")
    return outcomes(entitled, t)


def issue_programme_outputs(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR, out: str | None = None) -> DataFrame:
    """Run the issuing, read back all that it wrote, and name the outputs that contradict a student's outcome.

    One row per student with the values found in the written files.  ``problems`` may hold
    ``directory``, ``funding``, ``payload`` and ``policy``; it is empty but for ``policy`` where
    students with different grants share an address.  Bookshops whose directory line or funding is
    missing, surplus or different go to ``<out>/merchant_differences``.  By default ``out`` is a new
    folder in the work folder.
    """
    t, out = Tables(spark, tables), (out or run_dir(spark, "issuing")).rstrip("/")
    outcome = run_issuing(spark, tables, out, school_year).select("student_id", F.struct("address", "funding_amount", "voucher").alias("want"))
    entitled = spark.read.parquet(f"{out}/entitlements").select("student_id", "status", F.col("cap").alias("due"))
    directory = spark.read.option("header", True).schema("student_id bigint, address string").option("enforceSchema", False).csv(f"{out}/student_directory.csv")
    shops = merchant_addresses(t.merchants)
    approved = shops.agg(F.array_sort(F.collect_list("address"))).scalar()
    policies = spark.read.parquet(f"{out}/policies").select(parse_policy(F.col("body")).alias("p"))
    # Compared where they are read, so that the lists of bookshops are not moved.  A policy without bookshops has none to read back.
    same_shops = F.array_sort(F.coalesce("p.receivers", F.array().cast("array<string>"))).eqNullSafe(approved)
    policies = policies.select("p.address", "p.cap", same_shops.alias("same_shops"))
    funding = spark.read.parquet(f"{out}/student_funding").select("student_id", F.col("amount").alias("funding_amount"))
    vouchers = spark.read.parquet(f"{out}/vouchers").select("address", "payload")
    _merchant_differences(spark, out, shops).write.mode("overwrite").parquet(f"{out}/merchant_differences")

    ok = F.col("status") == "ok"
    read = entitled.join(directory, "student_id", "left").join(policies, "address", "left").join(funding, "student_id", "left")
    read = read.join(vouchers, "address", "left").join(outcome, "student_id")
    same_policy = F.col("cap").eqNullSafe(F.col("due")) & F.coalesce("same_shops", F.lit(False))
    problems = F.array_compact(
        F.array(
            F.when(~F.col("address").eqNullSafe(F.col("want.address")), "directory"),
            F.when(ok & ~F.col("funding_amount").eqNullSafe(F.col("want.funding_amount")), "funding"),
            F.when(ok & (F.col("payload").isNotNull() != (F.col("want.voucher") == "ok")), "payload"),
            F.when(ok & ~same_policy, "policy"),
        )
    )
    only_ok = [F.when(ok, F.col(c)).alias(c) for c in ("cap", "funding_amount", "payload")]
    return read.select("student_id", "status", "address", *only_ok, problems.alias("problems"))


def _merchant_differences(spark: SparkSession, out: str, shops: DataFrame) -> DataFrame:
    """Bookshop addresses that the written merchant directory or funding does not hold exactly once, as due."""
    listed = spark.read.option("header", True).schema("address string").option("enforceSchema", False).csv(f"{out}/merchant_directory.csv")
    funded = spark.read.parquet(f"{out}/merchant_funding").where(F.col("amount") == config.MERCHANT_ACTIVATION).select(F.col("receiver").alias("address"))
    sides = {"due": shops, "directory": listed, "funding": funded}
    counts = [F.count_if(F.col("side") == side).alias(side) for side in sides]
    both = reduce(DataFrame.unionByName, [rows.withColumn("side", F.lit(side)) for side, rows in sides.items()])
    return both.groupBy("address").agg(*counts).where("directory != due or funding != due")

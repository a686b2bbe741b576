-- One row per bookshop address from its latest listing.
SELECT address, shop_name, city, listed_at, listings FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY listed_at DESC, shop_name DESC NULLS LAST, city DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY address) AS listings
    FROM merchants WHERE address IS NOT NULL
) WHERE rn = 1

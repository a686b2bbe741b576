"""The wordings of licence notices, and full texts of licences, by SPDX name."""

from __future__ import annotations

from importlib.resources import files

PERMISSION = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
    "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A '
    "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
    "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CONDITIONS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific "
    "prior written permission."
)
BSD_REST = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES '
    "OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
    "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY "
    "WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this "
    "permission notice appear in all copies."
)
ISC_REST = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN '
    "NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
APACHE_REST = (
    ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
    "ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."
)
UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
    "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
)
BOOST = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "
    '"Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom '
    "the Software is furnished to do so"
)
ZLIB = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
    "following restrictions:"
)
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = [("GPL", "1"), ("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")]
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
CREATIVE |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# What the Affero licence has in place of section 13 of the GPL.
REMOTE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the Program, your modified version "
    "must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of "
    "facilitating copying of software. "
)


def _short(name: str) -> list[str]:
    """Sentences that put a work under a licence by its name."""
    return [f"Licensed under the {name}.", f"Released under the {name}.", f"This work is licensed under the {name}."]


def _gnu(kind: str, version: str) -> list[str]:
    name, program = GNU[kind], "library" if kind == "LGPL" else "program"
    terms = f"This {program} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
    warranty = (
        f" This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        f"PARTICULAR PURPOSE. See the {name} for more details."
    )
    later = f"{terms}, either version {version} of the License, or (at your option) any later version."
    return [*_short(f"{name}, version {version}"), *_short(f"{name} v{version}"), *_short(f"{kind}v{version}"), later, later + warranty, f"{terms}, version {version}."]


def _creative(kind: str, version: str) -> list[str]:
    name = f"Creative Commons {CREATIVE[kind]} {version}"
    return [f"Licensed under CC {kind} {version}.", *(f"This work is licensed under a {name}{scope} License." for scope in ("", " International", " Unported"))]


def _texts() -> dict[str, str]:
    """Full texts; the one of the Affero licence is made from the GPL's, from which little sets it apart."""
    folder = files("cedolino.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    gpl = texts["GPL-3.0"]
    before, after = gpl.index("  13. Use with the GNU Affero"), gpl.index("  14. Revised Versions")
    affero = gpl[:before].replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC") + REMOTE + gpl[after:]
    return texts | {"AGPL-3.0": affero.replace("GNU General Public License", GNU["AGPL"])}


def notices() -> dict[str, list[str]]:
    """Names of licences and the texts by which they are known."""
    found = {
        "Apache-1.1": _short("Apache License, Version 1.1"),
        "Apache-2.0": [*_short("Apache License, Version 2.0"), *_short("Apache License 2.0"), *_short("Apache 2.0 license"), APACHE, APACHE + APACHE_REST],
        "MIT": [*_short("MIT License"), PERMISSION, PERMISSION + MIT_REST],
        "BSD-2-Clause": [*_short("BSD 2-Clause License"), *_short("Simplified BSD License"), REDISTRIBUTION + BSD_CONDITIONS + BSD_REST],
        "BSD-3-Clause": [
            *_short("BSD 3-Clause License"),
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            REDISTRIBUTION,
            REDISTRIBUTION + BSD_CONDITIONS + BSD_NAMES + BSD_REST,
        ],
        "ISC": [*_short("ISC License"), ISC, ISC + ISC_REST],
        "MPL-1.1": _short("Mozilla Public License, version 1.1"),
        "MPL-2.0": [
            *_short("Mozilla Public License, version 2.0"),
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
            "https://mozilla.org/MPL/2.0/.",
        ],
        "EPL-1.0": _short("Eclipse Public License 1.0"),
        "EPL-2.0": [*_short("Eclipse Public License 2.0"), "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
        "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.", BOOST],
        "Zlib": [*_short("zlib License"), ZLIB],
        "Unlicense": [*_short("Unlicense"), UNLICENSE],
        "CC0-1.0": ["Licensed under CC0 1.0.", *_short("CC0 1.0 Universal license")],
        "All-rights-reserved": ["All rights reserved."],
    }
    for kind, version in GNU_VERSIONS:
        found[f"{kind}-{version if '.' in version else version + '.0'}"] = _gnu(kind, version)
    for kind in CREATIVE:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{kind}-{version}"] = _creative(kind, version)
    for name, text in _texts().items():
        found[name] = [*found[name], text]
    return found

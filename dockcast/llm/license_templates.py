"""Reference licence templates for licence detection, as (SPDX identifier, text) pairs."""

# Creative Commons conditions in addition to attribution, as (abbreviation, full name).
_CC_CONDITIONS = (
    ("", ""),
    ("-NC", "-NonCommercial"),
    ("-NC-ND", "-NonCommercial-NoDerivatives"),
    ("-NC-SA", "-NonCommercial-ShareAlike"),
    ("-ND", "-NoDerivatives"),
    ("-SA", "-ShareAlike"),
)
_CC_VERSIONS = (
    ("2.0", "Generic"),
    ("2.5", "Generic"),
    ("3.0", "Unported"),
    ("4.0", "International"),
)
# GNU licences, as (abbreviation, name, version, date in the title of the full text).
_GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", "3.0", "19 November 2007"),
    ("GFDL", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL", "GNU Free Documentation License", "1.3", "3 November 2008"),
    ("GPL", "GNU General Public License", "1.0", "February 1989"),
    ("GPL", "GNU General Public License", "2.0", "June 1991"),
    ("GPL", "GNU General Public License", "3.0", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2.0", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3.0", "29 June 2007"),
)
# Common spellings of each licence name in one-line notices.
_NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0"),
    ("ISC", "ISC"),
    ("MIT", "MIT"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "MPL 2.0"),
    *(
        (f"{abbr}-{version}", f"{name} {version}")
        for abbr, full, version, _ in _GNU_LICENSES
        for name in (abbr, full)
    ),
    *(
        (f"CC-BY{abbr}-{version}", name)
        for abbr, full in _CC_CONDITIONS
        for version, edition in _CC_VERSIONS
        for name in (
            f"CC BY{abbr} {version}",
            f"a Creative Commons Attribution{full} {version} {edition} License",
        )
    ),
)
# Long licences are matched by title rather than by full text.
_TITLES = (
    (
        "Apache-2.0",
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
    ),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *(
        (f"{abbr}-{version}", f"{name}\nVersion {version}, {date}")
        for abbr, name, version, date in _GNU_LICENSES
    ),
)

# Published licence texts and standard headers, with copyright lines removed.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEMPLATES: tuple[tuple[str, str], ...] = (
    (
        "AGPL-3.0",
        _GPL_HEADER.format(name="GNU Affero General Public License", version="3"),
    ),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD.format(third_clause="")),
    ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("GPL-2.0", _GPL_HEADER.format(name="GNU General Public License", version="2")),
    ("GPL-3.0", _GPL_HEADER.format(name="GNU General Public License", version="3")),
    ("ISC", _ISC),
    (
        "LGPL-2.1",
        _GPL_HEADER.format(name="GNU Lesser General Public License", version="2.1"),
    ),
    (
        "LGPL-3.0",
        _GPL_HEADER.format(name="GNU Lesser General Public License", version="3"),
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT),
    ("MPL-2.0", _MPL_HEADER),
    *_TITLES,
    *((spdx_id, f"Licensed under {name}.") for spdx_id, name in _NAMES),
)

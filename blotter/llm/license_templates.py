"""Default templates for license scanning: license texts, file headers and one-line notices, by SPDX identifier."""

from __future__ import annotations

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a
copy of the {name} along with this program.
"""

# Full text for short licenses, and the standard file header for long ones.
LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(
        name="GNU Affero General Public License", version="3"
    ),
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version="3"),
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
""",
    "LGPL-2.1": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="3"
    ),
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated
but is not required. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software. This notice may not be removed or altered from any source distribution.
""",
}

# Placeholder for an unrecognized license, or for a missing or unrecognized license version.
UNKNOWN = "unknown"

# Opening phrases of one-line notices, and the subjects used in "This <subject> is licensed under".
NOTICE_PREFIXES = (
    "Licensed",
    "Released",
    "Distributed",
    "Available",
    "This work is licensed",
)
NOTICE_SUBJECTS = (
    "code",
    "content",
    "file",
    "library",
    "project",
    "repository",
    "software",
    "work",
)

# Full names of the Creative Commons conditions, and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_TERMS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

# Maps each versioned license family to its known versions and the aliases used for it in notices.
LICENSE_FAMILIES = {
    "AGPL": (
        ["3.0"],
        ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL"],
    ),
    "Apache": (["2.0"], ["the Apache License", "Apache"]),
    "GPL": (
        ["2.0", "3.0"],
        ["the GNU General Public License", "the GNU GPL", "the GPL"],
    ),
    "LGPL": (
        ["2.1", "3.0"],
        ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    ),
    "MPL": (["2.0"], ["the Mozilla Public License", "the MPL"]),
    **{
        f"CC-{terms}": (
            ["3.0", "4.0"],
            [
                f"CC {terms}",
                f"a Creative Commons {'-'.join(map(_CC_CONDITIONS.get, terms.split('-')))}",
            ],
        )
        for terms in _CC_TERMS
    },
}
LICENSE_NAMES = {
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD 2-Clause", "the 2-Clause BSD"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD 3-Clause", "the 3-Clause BSD"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "ISC": ["the ISC License", "ISC"],
    "MIT": ["the MIT License", "MIT"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
    **{
        f"{family}-{version}": [
            f"{name}{', Version' * name.endswith('License')} {version}"
            for name in names
        ]
        for family, (versions, names) in LICENSE_FAMILIES.items()
        for version in versions
    },
}
_UNVERSIONED_NAMES = {
    f"BSD-{UNKNOWN}": ["BSD"],
    **{f"{family}-{UNKNOWN}": names for family, (_, names) in LICENSE_FAMILIES.items()},
}

# Double brackets mark the required phrase that identifies the license and must appear in every match.
TEMPLATES: tuple[tuple[str, str], ...] = (
    *LICENSE_TEXTS.items(),
    *(
        (license_id, f"{prefix} [[under {name}]]")
        for license_id, names in (LICENSE_NAMES | _UNVERSIONED_NAMES).items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(
        (license_id, f"SPDX-License-[[Identifier: {license_id}]]")
        for license_id in LICENSE_NAMES
    ),
    *(
        (UNKNOWN, f"This {subject} is [[licensed under]]")
        for subject in NOTICE_SUBJECTS
    ),
    (UNKNOWN, "[[SPDX-License-Identifier]]"),
    ("LicenseRef-All-Rights-Reserved", "[[All rights reserved]]"),
)

"""Text templates for detecting common licenses. License names are SPDX identifiers where available."""

from __future__ import annotations

from importlib.resources import files
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A license template. ``kind`` is "text" (the full license), "header" (its full standard file header),
    "excerpt" (the opening clauses of either) or "notice" (a short reference to the license).
    """

    license: str
    kind: str
    text: str


# The grants and conditions of short licenses, which are often quoted without the rest.
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_TEXT_OPENINGS = {
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
}

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_TEXT_ENDINGS = {
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "Unlicense": """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
https://unlicense.org""",
}

# Licenses whose published text is stored in the license_texts directory.
_FILE_BACKED_LICENSES = (
    "Apache-2.0",
    "CC0-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "MPL-2.0",
)

# The file headers that longer licenses recommend.
_HEADER_OPENINGS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at""",
}

_HEADER_ENDINGS = {
    "Apache-2.0": """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
    "MPL-2.0": "http://mozilla.org/MPL/2.0",
}

_GNU_OPENING = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_GNU_HEADER = """This {work} {opening} This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details. You should have received a copy of the {name} along with this {work}. If not, {address}"""

# Every variant is generated for every GNU license, so their templates differ only by name and version.
_GNU_WORKS = ("program", "library")
_GNU_ADDRESSES = (
    "see https://www.gnu.org/licenses",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
)

_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
}

# Phrases used to refer to a license in prose.
_NOTICE_PHRASES = {
    "All-Rights-Reserved": ("All rights reserved",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": ("under the ISC License",),
    "MIT": ("under the MIT License", "terms of the MIT License"),
    "MPL-2.0": ("Mozilla Public License 2.0",),
}

_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _read_license_text(name: str) -> str:
    """Read a bundled license text, stripping leading and trailing whitespace and punctuation."""
    return (
        (files(__package__) / "license_texts" / f"{name}.txt")
        .read_text(encoding="utf-8")
        .strip(" \n.!>")
    )


def common_templates() -> list[Template]:
    templates = [
        Template(name, "text", f"{text} {_TEXT_ENDINGS[name]}")
        for name, text in _TEXT_OPENINGS.items()
    ]
    templates += [
        Template(name, "text", _read_license_text(name))
        for name in _FILE_BACKED_LICENSES
    ]
    for name, text in _HEADER_OPENINGS.items():
        templates.append(Template(name, "header", f"{text} {_HEADER_ENDINGS[name]}"))
    templates += [
        Template(name, "excerpt", text)
        for name, text in (_TEXT_OPENINGS | _HEADER_OPENINGS).items()
    ]
    templates += [
        Template(name, "notice", text)
        for name, texts in _NOTICE_PHRASES.items()
        for text in texts
    ]
    for short_name, (name, versions) in _GNU_LICENSES.items():
        templates.append(Template(short_name, "notice", name))
        for version in versions:
            license_id = f"{short_name}-{float(version)}"
            templates.append(
                Template(license_id, "notice", f"{name}, version {version}")
            )
            opening = _GNU_OPENING.format(name=name, version=version)
            templates.append(Template(license_id, "excerpt", opening))
            for work, address in product(_GNU_WORKS, _GNU_ADDRESSES):
                header = _GNU_HEADER.format(
                    work=work, opening=opening, name=name, address=address
                )
                templates.append(Template(license_id, "header", header))
    for terms in _CREATIVE_COMMONS:
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            phrases = (
                f"licensed under CC {terms}",
                f"released under CC {terms}",
                f"Creative Commons {full_name}",
            )
            templates += [
                Template(f"CC-{terms}-{version}", "notice", f"{phrase} {version}")
                for phrase in phrases
            ]
    license_names = dict.fromkeys(template.license for template in templates)
    return templates + [
        Template(name, "notice", f"SPDX-License-Identifier: {name}")
        for name in license_names
    ]

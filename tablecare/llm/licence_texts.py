"""Public licence texts and notices, by SPDX identifier. Digests are made from these.

The folder ``licences`` holds full texts, one file for each identifier. Covered in full are
Apache-2.0, Artistic-1.0-Perl, BSD-2-Clause, BSD-3-Clause, BSL-1.0, CC-BY-SA-4.0, CC0-1.0,
EPL-1.0, GFDL 1.2 and 1.3, GPL 1 to 3, ISC, LGPL 2 to 3, MIT, MPL 1.1 and 2.0, OFL-1.1,
Unlicense and Zlib; a licence whose text names its owner is known in its usual wordings only.
GNU texts are the same for "only" and "or later" and are reported as "only".
"""

from __future__ import annotations

import re
from importlib import resources

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# What may stand above a text.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License",
                     'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License", "BSD License"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License"),
}
# Instructions for authors, which copies often leave out.
APPENDIX = re.compile(r"(?:(?<=END OF TERMS AND CONDITIONS)|\n[^\n]*(?=Exhibit A - Source Code Form License Notice)"
                      r"|\n(?=For more information, please refer to)).*", re.DOTALL)
# Wordings in use besides that of the file, as (pattern, other wording).
WORDINGS = [(r"51 Franklin Street, Fifth Floor,\s+Boston,\s+MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
            (r"name of the copyright holder nor", "name of the author nor"),
            (r"name of the copyright holder nor", "name of the copyright owner nor"),
            (r"(?m)^[123]\. (?=Redistributions|Neither)", "* ")]

# (identifier, kind, text)
NOTICES = [
    ("MIT", "notice", "Released under the MIT License."),
    ("MIT", "notice", "Licensed under the MIT License."),
    ("MIT", "notice", "This project is licensed under the MIT License."),
    ("MIT", "notice", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "notice", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "notice", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "notice", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "notice", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "notice", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "notice", "Licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "notice", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "notice", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "notice", "Licensed under CC0 1.0."),
]


def wordings(identifier: str, text: str) -> set[str]:
    """A full text as it is in use: with other wordings, without its appendix, under a title."""
    out = {text}
    for pattern, other in WORDINGS:
        out |= {re.sub(pattern, other, t) for t in out}
    out |= {APPENDIX.sub("", t) for t in out}
    if identifier in TITLES:
        out |= {"All rights reserved.\n" + t for t in out}
        out |= {f"{title}\n{t}" for title in TITLES[identifier] for t in out}
    return out


def known() -> list[tuple[str, str, str]]:
    """All known licence texts and notices as (identifier, kind, text)."""
    full = {"MIT": MIT, "ISC": ISC}
    for file in resources.files(__package__).joinpath("licences").iterdir():
        full[file.name.removesuffix(".txt")] = file.read_text("utf-8")
    return NOTICES + [(name, "text", t) for name in sorted(full) for t in sorted(wordings(name, full[name]))]

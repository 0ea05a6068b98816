"""Known licence texts: full texts, the long ones from the files beside, and the notices that name a licence."""

import re
from importlib.resources import files

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{_WARRANTY}"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

#: Licence and full text, with and without the licence's title.
FULL_TEXTS = [
    (licence, text)
    for licence, title, body in [
        ("MIT", "MIT License", _MIT),
        ("ISC", "ISC License", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear "
                               f"in all copies.\n\n{_ISC_WARRANTY}"),
        ("0BSD", "BSD Zero Clause License", f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"),
        ("BSD-2-Clause", "BSD 2-Clause License", f"{_BSD_CONDITIONS}\n\n{_BSD_WARRANTY}"),
        ("BSD-3-Clause", "BSD 3-Clause License", f"{_BSD_CONDITIONS}\n\n{_BSD_NAMES}\n\n{_BSD_WARRANTY}"),
        ("Apache-2.0", "Apache License 2.0", _APACHE_HEADER),
    ]
    for text in (body, f"{title}\n\n{body}")
]

#: Headers of source files under a GNU licence: the paragraph that names it, by licence and version.
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""
FULL_TEXTS += [
    (f"{short}-{version}", _GNU_HEADER.format(work=work, name=name, version=version))
    for short, name, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",)))
    for version in versions for work in ("program", "library")
]

#: The part after a licence's terms that tells how to use it, which many copies leave out.
_HOW_TO = re.compile(r"^[ \t]*(?:(?:appendix|addendum):[ \t]*)?how to (?:apply|use) (?:these terms|the apache|this license)", re.I | re.M)
FULL_TEXTS += [
    (file.name.removesuffix(".txt"), text)
    for file in sorted(files("docshelf.llm").joinpath("licence_files").iterdir(), key=lambda file: file.name)
    for whole in [file.read_text(encoding="utf-8")]
    for text in dict.fromkeys([whole, _HOW_TO.split(whole)[0]])
]

#: Licence and the names that notices use for it.
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0"],
} | {
    f"{short}-{version}": [f"the GNU {name}General Public License, version {version}",
                           f"the GNU {name}General Public License v{version}", f"{short} v{version}"]
    for short, name, versions in (("GPL", "", "23"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"))
    for version in versions
} | {
    f"CC-{terms}-{version}": [f"CC {terms} {version}", f"CC-{terms}-{version}",
                              f"a Creative Commons {terms} {version} License"]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under",
            "This software is licensed under", "This project is licensed under", "SPDX-License-Identifier:"]

KNOWN = FULL_TEXTS + [(licence, f"{opening} {name}") for licence, names in NAMES.items()
                      for name in [*names, licence] for opening in OPENINGS]

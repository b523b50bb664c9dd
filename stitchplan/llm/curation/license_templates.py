"""Templates for license detection: common license names and standard notices.

Keys are SPDX identifiers, and notices use the wording that each license prescribes.
"""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LICENSE_ALIASES = {
    "AGPL-3.0": ["GNU Affero General Public License 3", "GNU AGPL 3"],
    "Apache-2.0": [
        "Apache Software License 2",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "BSL-1.0": ["Boost Software License 1"],
    "CC-BY-4.0": ["Creative Commons Attribution 4 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4 International"],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4 International"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero 1 Universal"],
    "EPL-2.0": ["Eclipse Public License 2"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3"],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1", "GNU LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3", "GNU LGPL 3"],
    "MIT": [],
    "MPL-1.1": ["Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License 2"],
    "Unlicense": [],
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

_GNU_TITLE = "GNU {} Public License Version {}, {}"

_GNU_VERSIONS = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission."""
    ),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx_id, name)
        for spdx_id, aliases in _LICENSE_ALIASES.items()
        for name in (spdx_id, *aliases)
    ),
    *_NOTICES.items(),
    *(
        (spdx_id, template.format(*version_info))
        for spdx_id, version_info in _GNU_VERSIONS.items()
        for template in (_GNU_NOTICE, _GNU_TITLE)
    ),
)

"""Templates for public licence texts and their common notices, labelled by SPDX identifier."""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": [
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
}
_GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_LICENSE_NAMES |= {
    spdx: [f"the {name}, version {version}"] for spdx, (name, version) in _GNU.items()
}
_LICENSE_NAMES |= {
    f"CC-{code}-4.0": [
        f"CC {code} 4.0",
        f"a Creative Commons {terms} 4.0 International License",
    ]
    for code, terms in _CREATIVE_COMMONS.items()
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {0} as published by the Free Software Foundation, either version {1} of the License, or
(at your option) any later version."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {0} This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. The software is provided "as is" and the author
        disclaims all warranties with regard to this software including all implied warranties of
        merchantability and fitness. In no event shall the author be liable for any special, direct,
        indirect, or consequential damages or any damages whatsoever resulting from loss of use,
        data or profits, whether in an action of contract, negligence or other tortious action,
        arising out of or in connection with the use or performance of this software.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The Software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement. In no event shall the authors or copyright
        holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the Software or the
        use or other dealings in the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}

TEMPLATES = (
    *(Template(spdx, text) for spdx, text in _LICENSE_TEXTS.items()),
    *(
        Template(spdx, _GNU_NOTICE.format(*name_and_version))
        for spdx, name_and_version in _GNU.items()
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        Template(spdx, f"{prefix} {name}.")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)


def read_templates(template_dir: str | Path) -> tuple[Template, ...]:
    """Load a template from each local ``<identifier>.txt`` file, named as in the SPDX list."""
    files = sorted(Path(template_dir).glob("*.txt"))
    if not files:
        raise FileNotFoundError(f"{template_dir} holds no .txt files")
    return tuple(
        Template(file.stem, file.read_text("utf-8", "replace")) for file in files
    )

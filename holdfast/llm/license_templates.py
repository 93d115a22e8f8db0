"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license. A match may be approximate, but must contain ``key``."""

    license: str
    text: str
    key: str = ""


# License names and prefixes that are combined into one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
NOTICE_PREFIXES = ["Licensed under", "Released under", "This work is licensed under"]

# Standard license texts and file headers.
MIT_TEXT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
ISC_TEXT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
"""
UNLICENSE_TEXT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""


def _gnu_header(spdx_id: str, variant: str, version: int) -> Template:
    key_phrase = (
        f"GNU {variant} Public License as published by the Free Software Foundation, "
        f"either version {version}"
    )
    text = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {key_phrase} of the License, or (at your option) any later version."
    )
    return Template(spdx_id, text, key_phrase)


TEMPLATES = (
    *(
        Template(
            spdx_id, f"{prefix} {name}", name.removeprefix("the ").removeprefix("a ")
        )
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(
        Template(name, f"SPDX-License-Identifier: {name}", f"Identifier: {name}")
        for name in LICENSE_NAMES
    ),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
    Template("MIT", MIT_TEXT),
    Template("ISC", ISC_TEXT),
    Template("BSD-2-Clause", BSD_TEXT),
    Template("BSD-3-Clause", BSD_TEXT + BSD_THIRD_CLAUSE, "endorse or promote"),
    Template("Apache-2.0", APACHE_HEADER, "Apache License"),
    Template("MPL-2.0", MPL_HEADER, "Mozilla Public License"),
    Template("Unlicense", UNLICENSE_TEXT),
    _gnu_header("GPL-2.0", "General", 2),
    _gnu_header("GPL-3.0", "General", 3),
    _gnu_header("LGPL-3.0", "Lesser General", 3),
    _gnu_header("AGPL-3.0", "Affero General", 3),
)

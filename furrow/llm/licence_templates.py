"""Notice and full-text templates for common licences, keyed by SPDX identifier."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.frames import create_local_df

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third} This software is provided by the copyright holders and contributors "as
is" and any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_BSD_THIRD_CONDITION = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""


def _gnu_notices(name: str, version: str) -> list[str]:
    notice = f"This work is licensed under the GNU {name}, version {version}."
    return [notice, _GNU_HEADER.format(name=name, version=version)]


def _creative_commons_notices(abbreviation: str, name: str) -> list[str]:
    notice = f"This work is licensed under a Creative Commons {name} 4.0 International License."
    return [
        f"Licensed under CC {abbreviation} 4.0.",
        f"{name} 4.0 International",
        notice,
    ]


# Common wordings used to declare each licence in a file.
LICENCE_NOTICES = {
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE_HEADER],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS.format(third=""),
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_CONDITIONS.format(third=_BSD_THIRD_CONDITION),
    ],
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0 Universal."],
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "ISC": ["Released under the ISC License.", _ISC_GRANT],
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3"),
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT_TEXT,
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        _MOZILLA_HEADER,
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}


def load_full_texts() -> dict[str, str]:
    """Load full licence texts, including older versions so they are not matched as newer ones."""
    files = (resources.files("furrow.llm") / "licence_texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }
    return texts | {
        name: LICENCE_NOTICES[name][-1]
        for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT")
    }


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` per notice, full text, SPDX tag and rights-reserved line."""
    rows = [(name, text) for name, texts in LICENCE_NOTICES.items() for text in texts]
    rows += sorted(load_full_texts().items() - set(rows))
    spdx_tags = [(name, f"SPDX-License-Identifier: {name}") for name in LICENCE_NOTICES]
    rights_reserved = [
        (RIGHTS_RESERVED, text)
        for text in ("All rights reserved.", "Copyright (c). All rights reserved.")
    ]
    return create_local_df(
        spark, [*rows, *spdx_tags, *rights_reserved], "licence string, text string"
    )

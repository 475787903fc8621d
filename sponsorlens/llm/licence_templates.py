"""Standard text templates for common licence notices, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.operators.tables import create_summary_df

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names and aliases for each licence.
_LICENCE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}

# One-line notices that name a licence.
_NOTICE_PHRASES = (
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under {}",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {name} for more details."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_WARRANTY = """Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return a DataFrame of ``licence`` and ``text``, with several templates per licence."""
    rows = [
        (RIGHTS_RESERVED, "All rights reserved"),
        (RIGHTS_RESERVED, "Copyright (c) All rights reserved"),
        ("Apache-2.0", _APACHE_HEADER),
        ("Apache-2.0", f"{_APACHE_HEADER} {_APACHE_WARRANTY}"),
        ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_WARRANTY}"),
        ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_WARRANTY}"),
        ("ISC", _ISC_GRANT),
        ("MIT", _MIT_GRANT),
        ("MPL-2.0", _MPL_HEADER),
        ("Unlicense", _UNLICENSE_GRANT),
    ]
    for licence, names in _LICENCE_NAMES.items():
        rows.append((licence, f"SPDX-License-Identifier: {licence}"))
        rows += [
            (licence, phrase.format(name))
            for name in names
            for phrase in _NOTICE_PHRASES
        ]
        if "GPL" in licence:
            name, version = names[0].split(" version ")
            for header in (_GNU_HEADER, f"{_GNU_HEADER} {_GNU_WARRANTY}"):
                rows.append((licence, header.format(name=name, version=version)))
    return create_summary_df(spark, rows, "licence string, text string")

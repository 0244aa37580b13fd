"""Standard templates for licence scanning."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.tables import literal_table

# Common one-line notices and the grant clauses of public licences, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "LicenseRef-Proprietary": ("All rights reserved.",),
}

# GNU licences as (SPDX identifier, name, version).
GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Creative Commons licence codes mapped to their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_license_texts() -> dict[str, tuple[str, ...]]:
    gnu_texts = {
        spdx_id: (
            f"This work is licensed under the GNU {name}, version {version}.",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License",
        )
        for spdx_id, name, version in GNU_LICENSES
    }
    cc_texts = {
        f"CC-{code}-4.0": (
            f"Licensed under CC {code} 4.0.",
            f"Creative Commons {full_name} 4.0 International License",
        )
        for code, full_name in CREATIVE_COMMONS.items()
    }
    return LICENSE_TEXTS | gnu_texts | cc_texts


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return each licence's texts and SPDX tag as ``template``, ``license`` and ``text`` rows."""
    rows = [
        {"template": f"{spdx_id}#{number}", "license": spdx_id, "text": text}
        for spdx_id, texts in _build_license_texts().items()
        for number, text in enumerate(
            (*texts, f"SPDX-License-Identifier: {spdx_id}"), 1
        )
    ]
    return literal_table(spark, rows, "template:string,license:string,text:string")

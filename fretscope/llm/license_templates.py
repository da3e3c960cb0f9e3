"""Default license notice templates, used when the caller does not supply its own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each license (by SPDX identifier, where one exists) to its category, followed by its common notice texts.
LICENSE_NOTICES = {
    "MIT": (
        "permissive",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "permissive",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied.",
    ),
    "BSD": (
        "permissive",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.",
    ),
    "ISC": (
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC-BY-4.0": (
        "permissive",
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC0-1.0": (
        "public_domain",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "Unlicense": (
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "copyleft",
        "GNU Lesser General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ),
    "MPL-2.0": (
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "all-rights-reserved": ("proprietary", "All rights reserved."),
}


def load_common_templates(spark: SparkSession) -> DataFrame:
    """Return LICENSE_NOTICES as a DataFrame of (license, terms, text), with one row per notice text."""
    rows = [
        F.struct(F.lit(name), F.lit(terms), F.lit(text))
        for name, (terms, *texts) in LICENSE_NOTICES.items()
        for text in texts
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.array(*rows)))
        .toDF("license", "terms", "text")
    )

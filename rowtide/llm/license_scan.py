"""Finding license notices and license texts in documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.containment import find_templates

#: One-line notices by license. They are short, so every pair of neighbouring words must be there.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "MIT License"),
    ("MIT", "Licensed under the MIT license"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "licensed under CC BY-ND 4.0"),
]

#: Passages of the license texts themselves, as they are copied into files.
TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                     "the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                "later version."),
    ("GPL-2.0", "free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as "
                 "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                 "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
                "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
                "is furnished to do so, all subject to the following:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
                  "commercial or non-commercial, and by any means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions:"),
]

#: Texts that begin like another license: where the second is found, the first is only its beginning.
BEGINNINGS = [("BSD-2-Clause", "BSD-3-Clause")]

NOTICE_SHINGLE, NOTICE_CONTAINMENT = 2, 1.0


def scan_licenses(df: DataFrame, id: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] = NOTICES,
                  texts: list[tuple[str, str]] = TEXTS) -> DataFrame:
    """Which licenses each document names or contains.

    Returns ``id``, ``license`` and ``containment``, the share of the
    template's word sequences that the document has: all of a notice, and 0.8
    or more of a license text.  A passage that resembles several license texts
    counts for the closest.  Documents without a license, null and empty
    texts have no row.  Copies of a document share one row for each license.
    """
    spark = df.sparkSession
    def found(templates: list[tuple[str, str]], size: int, containment: float, notice: bool) -> DataFrame:
        table = spark.createDataFrame(templates, "license string, template string")
        return find_templates(df, table, id, text, "license", "template", containment=containment, size=size, best=not notice, together=notice)

    whole = found(texts, 5, 0.8, False)
    longer = F.create_map(*[F.lit(x) for pair in BEGINNINGS for x in pair])
    among = Window.partitionBy(id)
    whole = (whole.withColumn("_all", F.collect_set("license").over(among))
             .where(~F.coalesce(F.array_contains("_all", longer[F.col("license")]), F.lit(False))).drop("_all"))
    both = found(notices, NOTICE_SHINGLE, NOTICE_CONTAINMENT, True).unionByName(whole)
    return both.groupBy(id, "license").agg(F.max("containment").alias("containment"))

from rowtide.llm.license_scan import TEXTS, scan_licenses


def test_notices_and_texts(spark, documents):
    mit = dict(TEXTS)["MIT"].split()
    rows = [(1, None), (2, ""), (3, "the license of MIT"), (4, "x\n# MIT License.\ny"), (4, "x\n# MIT License.\ny"),
            (5, "word " * 5000 + " ".join(mit[:-6]).upper() + " word" * 5000), (6, " ".join(mit[:30])),
            (7, "This work is licensed under the GNU General Public License, version 3."), (8, "Licensed under CC BY-NC 4.0. MIT License")]
    got = sorted((r.doc_id, r.license) for r in scan_licenses(documents(rows)).collect())
    assert got == [(4, "MIT"), (5, "MIT"), (7, "GPL-3.0"), (8, "CC-BY-NC-4.0"), (8, "MIT")]
    assert scan_licenses(documents([])).count() == 0


def test_licenses_that_begin_alike_and_notices_side_by_side(spark, documents):
    start, third = dict(TEXTS)["BSD-2-Clause"], dict(TEXTS)["BSD-3-Clause"]
    gpl = "This file is licensed under the GNU General Public License, version 3. "
    apache = "Other parts: Licensed under the Apache License, Version 2.0 "
    rows = [(1, f"{start} 1. Keep this notice. 2. Keep it in binary form. 3. {third}"), (2, f"{start} 1. Keep this notice."),
            (3, gpl + "code " * 300 + apache), (4, apache + "and version 2 of the tool. " + gpl), (5, dict(TEXTS)["Unlicense"]), (6, dict(TEXTS)["BSL-1.0"])]
    got = sorted((r.doc_id, r.license) for r in scan_licenses(documents(rows)).collect())
    assert got == [(1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, "Apache-2.0"), (3, "GPL-3.0"), (4, "Apache-2.0"), (4, "GPL-3.0"),
                   (5, "Unlicense"), (6, "BSL-1.0")]


def test_headers_of_one_family_are_told_apart(spark, documents):
    def header(what, name, version, mark):
        return (f"This {what} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as published "
                f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
                f"This {what} is distributed in the hope that it will be useful. You should have received a copy of the GNU {name}.\n")

    headers = {"GPL-2.0": header("program", "General Public License", "2", ";"), "GPL-3.0": header("program", "General Public License", "3", ":"),
               "LGPL-2.0": header("library", "Library General Public License", "2", ";"),
               "LGPL-2.1": header("library", "Lesser General Public License", "2.1", ";"),
               "LGPL-3.0": header("program", "Lesser General Public License", "3", ":"),
               "AGPL-3.0": header("program", "Affero General Public License", "3", ":")}
    sets = [[name] for name in headers] + [["GPL-2.0", "LGPL-3.0"], ["AGPL-3.0", "GPL-3.0"], list(headers)]
    rows = [(i, "code\n" + "".join(headers[n] for n in names) * 2) for i, names in enumerate(sets)]
    got = sorted((r.doc_id, r.license) for r in scan_licenses(documents(rows)).collect())
    assert got == sorted((i, name) for i, names in enumerate(sets) for name in names)

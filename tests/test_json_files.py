"""Landed detail files read from a folder tree parse like the landed table."""

from __future__ import annotations

import os
import tempfile

from civicworks.sources.documents import current_contracts, read_json_files


def test_reads_whole_files_recursively(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    os.makedirs(os.path.join(root, "details", "2026-03-01", "retry"))
    files = {
        "details/2026-03-01/A1.json": '{"data": {"contractId": "A1", "description": "ROAD"}}',
        "details/2026-03-01/retry/A1.json": '{\n  "status": 200,\n  "code": "OK",\n  "data": {\n    "contractId": "A1"\n  }\n}',
        "details/2026-03-01/B2.json": '{"data": null}',
        "details/2026-03-01/C3.json": '{"data": {"contractId": "C3", "descr',
        "details/2026-03-01/notes.txt": "ignored",
    }
    for i, (name, text) in enumerate(files.items()):
        full = os.path.join(root, name)
        with open(full, "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(full, (1767225600 + i, 1767225600 + i))
    docs = read_json_files(spark, root)
    got = {r.path.split(root)[-1].lstrip("/"): r.body for r in docs.collect()}
    assert got == {k: v for k, v in files.items() if k.endswith(".json")}
    current = current_contracts(docs).collect()
    assert [(r.contractId, r.env_status) for r in current] == [("A1", 200)]

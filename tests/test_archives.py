"""Reading documents out of tar archives, on small archives the test builds."""

from __future__ import annotations

import io
import os
import tarfile
import tempfile

from civicworks.operators.loads import verify_archives
from civicworks.plans.loads import archive_document_read, archive_verification
from civicworks.sources.archives import archive_members, as_detail_docs, join_pieces, read_archives
from civicworks.sources.documents import parse_contracts
from civicworks.sources.tables import read_table


def add(tar, name, data: bytes, mtime=1767225600):
    info = tarfile.TarInfo(name)
    info.size, info.mtime = len(data), mtime
    tar.addfile(info, io.BytesIO(data))


def test_reads_members_of_plain_gzip_and_xz_archives(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    os.makedirs(os.path.join(folder, "nested"))
    expected = set()
    for i, (name, mode) in enumerate([("a.tar", "w"), ("nested/b.tar.gz", "w:gz"), ("c.tar.xz", "w:xz")]):
        with tarfile.open(os.path.join(folder, name), mode) as tar:
            dir_info = tarfile.TarInfo("details/")
            dir_info.type = tarfile.DIRTYPE
            tar.addfile(dir_info)
            body = '{"data": {"contractId": "X%d", "description": "ROAD, BARANGAY ÑODAN"}}' % i
            add(tar, f"details/X{i}.json", body.encode("utf-8"))
            expected.add((f"details/X{i}.json", body))
            add(tar, "details/readme.txt", b"not a document")
            add(tar, f"details/empty{i}.json", b"")
            expected.add((f"details/empty{i}.json", ""))
    # A made-up member whose bytes are not valid UTF-8.
    with tarfile.open(os.path.join(folder, "d.tar"), "w") as tar:
        add(tar, "details/bad.json", b'{"data": {"contractId": "B\xff"}}')
    expected.add(("details/bad.json", '{"data": {"contractId": "B�"}}'))
    with open(os.path.join(folder, "ignored.json"), "w") as f:
        f.write("{}")

    members = read_archives(spark, folder)
    got = {(r.member, r.body) for r in members.collect()}
    assert got == expected
    assert members.select("archive").distinct().count() == 4

    docs = parse_contracts(as_detail_docs(members))
    assert sorted(r.contractId for r in docs.collect()) == ["B�", "X0", "X1", "X2"]
    assert as_detail_docs(members).select("doc_id").distinct().count() == len(expected)


def packed(files, mode="w:xz"):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode=mode) as tar:
        for name, data in files:
            add(tar, name, data)
    return out.getvalue()


def test_verification(spark):
    docs = [(1, "d/a.json", "Ñ\n"), (2, "d/b.json", "new"), (3, "d/c.json", "c"), (4, "d/a.json", "other"), (5, "d/e.json", ""), (6, "d/f.json", "f")]
    one = packed([("d/a.json", "Ñ\n".encode()), ("d/b.json", b"old"), ("d/b.json", b"older"), ("d/x.json", b"x")])
    two = packed([("d/a.json", "Ñ\n".encode()), ("d/e.json", b"")], "w")
    lost = packed([("d/c.json", b"c"), ("d/long.json", b"l" * 5000)], "w")
    files = [("b.tar.xz.002", one[90:]), ("b.tar.xz.001", one[:90]), ("c.tar", two), ("cut.tar", lost[:2000]), ("cut.tar.xz", packed([("d/f.json", b"f")])[:-9]),
             ("headless.tar", packed([("d/f.json", b"f")], "w")[:1024]), ("empty.tar", b"")]
    table = spark.createDataFrame(files, "file_name string, content binary")
    members = archive_members(join_pieces(table))
    report = verify_archives(members, spark.createDataFrame(docs, "doc_id long, path string, body string")).collect()
    assert {r.doc_id: (r.state, r.archive) for r in report} == {
        1: ("archived", "b.tar.xz"), 2: ("differs", None), 3: ("missing", None), 4: ("differs", None), 5: ("archived", "c.tar"), 6: ("missing", None)}
    assert len(report) == len(docs)
    assert {r.archive for r in members.where("damage is not null").collect()} == {"cut.tar", "cut.tar.xz", "headless.tar", "empty.tar"}


def test_archives_table(spark, odd):
    landed = {(r.path, r.body) for r in read_table(spark, odd, "detail_docs").collect()}
    found = {(r.path, r.body) for r in archive_document_read(spark, odd).collect()}
    assert len(found & landed) > 100
    states = {r.path: r.state for r in archive_verification(spark, odd).where("state = 'archived'").collect()}
    assert set(states) == {path for path, _ in found & landed}

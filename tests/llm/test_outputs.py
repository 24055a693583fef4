"""Token files, archives and the language model."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelake.llm.archives import convert_archives, read_warc
from cinelake.llm.token_files import read_file, write_token_files
from texts import documents, made_up_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_hold_the_ids_of_whole_texts(spark, scratch):
    files = write_token_files(documents(spark), f"file://{scratch}/ids", TOKENIZER).orderBy("part").collect()
    found = [(k, x.tolist()) for f in files for k, x in read_file(f.path)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expect = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in made_up_documents()]
    assert found == sorted(expect, key=lambda x: (x[0] is not None, x[0] or 0, x[1])) or sorted(map(repr, found)) == sorted(map(repr, expect))
    assert [k for k, _ in found if k is not None] == sorted(k for k, _ in expect if k is not None)
    assert [k for k, _ in read_file(files[0].path, only=[3])] == [3] * sum(k == 3 for k, _ in read_file(files[0].path))


def test_a_damaged_frame_is_noticed(spark, scratch):
    path = write_token_files(documents(spark), f"file://{scratch}/ids", TOKENIZER).first().path.removeprefix("file://")
    content = bytearray(open(path, "rb").read())
    content[20] ^= 1  # deliberately corrupted for the test
    open(path, "wb").write(content)
    with pytest.raises(Exception):
        list(read_file(f"file://{path}"))


def archive(version: int, bodies: list[bytes]) -> bytes:
    """A made-up archive of either version."""
    block = b"%d 0 made-up\nfields\n\n" % version
    more = b"200 - - 0 x.arc " if version == 2 else b""
    return b"filedesc://x 0.0.0.0 20010101000000 text/plain %s%d\n" % (more, len(block)) + block + b"".join(
        b"http://h/%d 192.0.2.1 20010203040506 text/html %s%d\n" % (k, more, len(b)) + b + b"\n" for k, b in enumerate(bodies)
    )


def test_archives_of_both_versions_are_converted(spark, scratch):
    head = b"HTTP/1.1 200 OK\r\nX-Rank: %d\r\n\r\n"
    page = b"<p>\n\n" * 300
    rows = [("one", archive(1, [head % 1 + page, head % 2 + b"", page])), ("two", gzip.compress(archive(2, [head % 9 + page, head % 3 + b"short", head % 4 + b"short"]))), ("none", None), ("empty", b"")]
    files = convert_archives(spark.createDataFrame(rows, "path string, content binary"), f"file://{scratch}/warc", "X-Rank")
    found = read_warc(files).collect()
    kept = [r for r in found if r.record_type == "response" and r.payload_bytes == len(page)]
    assert len(found) == 6 and len(kept) == 1 and "X-Rank: 9" in kept[0].http_head
    assert [r.refers_to_id for r in found if r.record_type == "revisit"] == [kept[0].id] * 2
    assert {r.date for r in found} == {"2001-02-03T04:05:06Z"} and sum(r.payload_bytes == 5 for r in found) == 2

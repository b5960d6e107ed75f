"""Periodic runs, web archives and conversation repair against plain versions of themselves."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from fareline.llm import archives, runs, turns


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, kept under its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_every_period(spark):
    # Made-up texts: repeated stretches side by side, within each other, and texts without any.
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \n ", "a", "a " * 23, "a " * 24, "a\x0bb\tc " * 40 + "a b", "ä\xa0b c " * 9, "x" * 30_000]
    for _ in range(120):
        text: list[str] = []
        for _ in range(draw.randint(1, 6)):
            part = draw.choices("abc", k=draw.randint(1, 20))
            text += part * draw.choice([1, 1, 3, 5, 30])
        texts.append(" ".join(text))
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "b a " * 30, None), (9, texts[9], "again")]
    found = runs.collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        own = plain_runs(words)
        gone = {k for start, length, period in own for k in range(start + period, start + length)}
        expected.append((doc_id, len(words), tuple(own), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in found.collect()) == Counter(expected)
    best = {r.doc_id: r.best and tuple(r.best) for r in found.select("doc_id", runs.strongest_run(F.col("runs")).alias("best")).collect()}
    for doc_id, _, own, _ in expected:
        assert best[doc_id] == min(own, key=lambda r: (-r[1] / r[2], r), default=None)
    assert runs.collapse_periodic_runs(found.select("doc_id", "text").limit(0)).count() == 0


def test_archives_give_every_page_back(spark, scratch):
    # Made-up pages: copies, short pages, odd addresses, a null page and a null id.
    pages = [(i, f"https://example.org/{i}", f"<html><body><p>Text {i % 40} of a made-up page, {'word ' * (i % 40)}</p></body></html>" * 3) for i in range(1, 300)]
    pages += [(300, "https://example.org/a b\r\nWARC-Type: x", None), (301, None, ""), (302, "u", "short"), (303, "u", "short"), (None, "u", pages[5][2]), (304, "ü", "ü\0\r\n\r\n" * 50)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    written = archives.write_archives(frame, f"{scratch}/archives", archive_bytes=3_000)
    assert written.count() > 3 and written.agg(F.sum("records")).first()[0] == len(pages)
    first: dict[str, int] = {}
    for page_id, _, html in pages:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    expected = []
    for page_id, _, html in pages:
        payload, original = (html or "").encode(), first.get(html)
        again = original is not None and original != page_id
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", original if again else None, None if again else payload))
    found = archives.read_archives(written).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found) == Counter(expected)
    assert {r.page_id: r.url for r in found}[300] == "https://example.org/a b%0D%0AWARC-Type: x"
    assert archives.read_archives(archives.write_archives(frame.limit(0), f"{scratch}/none")).count() == 0


def test_archives_begin_with_their_dictionary(spark, scratch):
    import struct

    import zstandard
    from pyarrow import fs

    # Made-up pages with a common frame.
    pages = spark.range(3_000).selectExpr("id as page_id", "'u' as url", "concat('<html><head><title>A common frame</title></head><body>', repeat(sha(cast(id as string)), 9)) as html")
    path = archives.write_archives(pages.coalesce(1), f"{scratch}/archives").first()["path"]
    store, at = fs.FileSystem.from_uri(path)
    data = store.open_input_file(at).read()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    record = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size])).decompress(data[8 + size :])
    assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC/1.1\r\n") == 1


def plain_repair(kinds: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and first audit by trying every edit at every turn."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[float, str]:
        options: list[tuple[float, str]] = [(0, "")] if i == len(kinds) and last in ("", "a") else []
        turn = "a" if last == "u" else "u"
        if inserted < 3:
            cost, audit = rest(i, turn, inserted + 1)
            options.append((cost + 5, "I" + audit))
        if i < len(kinds):
            role, fault = kinds[i]
            moves = [(2, "D", last)]
            if fault in ("", "truncated"):
                moves += [(1 + 5 * bool(fault), "R", turn)] + ([(5 * bool(fault), "K", role)] if role in follow[last] else [])
            for price, letter, to in moves:
                cost, audit = rest(i + 1, to, 0)
                options.append((cost + price, letter + audit))
        return min(options, default=(float("inf"), ""))

    return rest(0, "", 0)


@pytest.mark.parametrize("bits", [17, 2])
def test_repairs_match_all_edits(spark, monkeypatch, bits):
    # Made-up chat turns with blank, repeated and cut-off texts, wrong and missing roles; bits 2 cuts conversations into blocks of four.
    monkeypatch.setattr(turns, "_BLOCK_BITS", bits)
    draw = random.Random(7)
    made = []
    for conv in [*range(150), None]:
        for turn in range(draw.randint(1, 14)):
            role = draw.choice(["user", "assistant"]) if draw.random() < 0.3 else ("user", "assistant")[turn % 2]
            role = draw.choice([role] * 9 + ["system", "tool", None, ""]) if turn else draw.choice(["system", role])
            text = draw.choice([f"Turn {turn}."] * 6 + ["", " \t", None, "Cut", "Again!", f"Odd {turn}? \n"])
            made.append((conv, None if draw.random() < 0.03 else turn + turn // 5, role, text, "x"))
    expected = {}
    grouped = defaultdict(list)
    for row in made:
        grouped[row[0]].append(row)
    frame = spark.createDataFrame(made, "conv_id long, turn long, role string, text string, place string").repartition(5)
    edits = turns.repair_conversations(frame)
    order = defaultdict(list)
    for r in edits.where("edit != 'I'").orderBy("place").collect():
        order[r.conv_id].append(r)
    for conv, rows in order.items():
        assert Counter((r.turn, r.role, r.text) for r in rows) == Counter((t, " " if role is None else role, " " if x is None else x) for _, t, role, x, _ in grouped[conv])
        numbers = [-1 if r.turn is None else r.turn for r in rows]
        assert numbers == sorted(numbers)
        seen, kinds, faults = set(), [], Counter()
        for r in rows:
            text = r.text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not text else "duplicate" if (r.role, r.text) in seen else "" if text[-1] in ".!?" else "truncated"
            seen.add((r.role, r.text))
            faults[fault] += 1
            kinds.append((r.role[:1] or " ", fault))
        cost, audit = plain_repair(kinds)
        output, last, at = [], "", 0
        for letter in audit:
            turn = "assistant" if last == "u" else "user"
            role = turn if letter in "IR" else rows[at].role
            if letter != "D":
                output.append(f"{role}:{'' if letter == 'I' else rows[at].text}")
                last = role[0]
            at += letter != "I"
        known = [n for n in numbers if n >= 0]
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(kinds, kinds[1:]))
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        expected[conv] = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(output).encode()).hexdigest())
    found = {r.conv_id: tuple(r)[1:] for r in turns.repair_report(edits).collect()}
    assert found == expected and len(found) == 151
    assert turns.repair_report(turns.repair_conversations(frame.limit(0))).count() == 0

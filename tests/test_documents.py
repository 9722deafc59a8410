"""Markdown chunking against a direct Python reading of the rules, HTML text, and search scores."""

import math
import re
from collections import Counter

from lakeforge.functions.html_text import html_to_text
from lakeforge.plans import search
from lakeforge.plans.documents import chunk_sections, doc_chunks, markdown_sections
from lakeforge.plans.search import search_topk, write_term_index
from lakeforge.storage import Workspace


def python_chunks(path, text, size=2000, overlap=300):
    headers = [None, None, None]
    sections, body, in_fence, current = [], [], False, [None, None, None]
    for line in text.split("\n"):
        if line.startswith("```"):
            in_fence = not in_fence
            body.append(line)
            continue
        m = re.match(r"^(#{1,3}) (.*)$", line)
        if m and not in_fence:
            sections.append((list(current), "\n".join(body)))
            level = len(m.group(1))
            headers[level - 1] = m.group(2).strip()
            for k in range(level, 3):
                headers[k] = None
            current, body = list(headers), []
        else:
            body.append(line)
    sections.append((list(current), "\n".join(body)))
    out = []
    for hdr, b in sections:
        b = b.strip()
        n = len(b)
        s = 0
        while n and (s == 0 or s < n - overlap):
            out.append((path, len(out), *hdr, b[s : s + size]))
            s += size - overlap
    return out


# Made-up documents covering: no heading, skipped level, a new level-1 heading after a level-3,
# an empty text, a fenced '#' line, and sections of exactly 2,000 and 2,001 characters.
DOCS = {
    "a.md": "plain text only\nsecond line",
    "b.md": "# Top\nintro\n### Deep\ndeep text\n# Next\nafter\n```\n# not a heading\n```\ntail\n#### four is text\nz",
    "c.md": "",
    "d.md": "## Two\n" + "x" * 2000 + "\n## Three\n" + "y" * 2001,
    "e.txt": "  \n# Only heading\n\n",
}


def test_chunks_match_python_reading(spark):
    docs = spark.createDataFrame(list(DOCS.items()), "relative_path string, text string")
    got = sorted(tuple(r) for r in chunk_sections(markdown_sections(docs)).collect())
    want = sorted(c for p, t in DOCS.items() for c in python_chunks(p, t))
    assert got == want
    sizes = {(r[0], r[1]): len(r[5]) for r in got}
    assert sizes[("d.md", 0)] == 2000 and sizes[("d.md", 1)] == 2000 and sizes[("d.md", 2)] == 301


def test_chunk_prefix(spark):
    pieces = spark.createDataFrame(
        [("p.md", 0, "A", None, "C", "body")], "relative_path string, chunk_index int, header_1 string, header_2 string, header_3 string, piece string"
    )
    row = doc_chunks(pieces).collect()[0]
    assert row["chunk"] == "p.md:\nA -> Cbody" and row["file_url"] == "stage://documents/p.md" and row["language"] == "English"


def test_html_to_text():
    html = "<html><head><title>T</title></head><body><h1>Big &amp; bold</h1><p>One</p><h3>Small</h3><p>Two &lt;3</p></body></html>"
    assert html_to_text(html).split("\n") == ["# Big & bold", "One", "### Small", "Two <3"]


def test_bm25_matches_direct_computation(spark):
    chunks = spark.createDataFrame(
        [("a", 0, "Cedar cedar pine", "English"), ("b", 0, "pine oak", "English"), ("c", 0, "cedar", "German"), ("d", 0, "!!!", "English")],
        "relative_path string, chunk_index int, chunk string, language string",
    )
    index = write_term_index(chunks, Workspace(spark, "search-test"))
    assert {(r["term"], r["relative_path"]): r["tf"] for r in index.postings.collect()}[("cedar", "a")] == 2
    queries = spark.createDataFrame(
        [(1, "CEDAR, pine", "English"), (2, "pine cedar", "English"), (3, "nothing", "English"), (4, "cedar", None)],
        "query_id long, query_text string, language string",
    )
    got = {(r["query_id"], r["rank"]): (r["relative_path"], r["score"]) for r in search_topk(queries, index).collect()}
    docs = {"a": ["cedar", "cedar", "pine"], "b": ["pine", "oak"], "c": ["cedar"]}
    n, avg = 3, (3 + 2 + 1) / 3

    def score(doc, terms):
        s = 0.0
        for t in terms:
            tf = docs[doc].count(t)
            if tf:
                nt = sum(t in d for d in docs.values())
                s += math.log(1 + (n - nt + 0.5) / (nt + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(docs[doc]) / avg))
        return s

    assert got[(1, 1)][0] == "a" and math.isclose(got[(1, 1)][1], score("a", ["cedar", "pine"]))
    assert got[(1, 2)][0] == "b" and math.isclose(got[(1, 2)][1], score("b", ["cedar", "pine"]))
    assert got[(1, 1)] == got[(2, 1)] and got[(1, 2)] == got[(2, 2)]
    assert not any(k[0] in (3, 4) for k in got)


def test_a_search_reads_only_the_folders_of_its_terms(spark, tmp_path):
    """All other folders are overwritten with bytes that no reader accepts."""
    texts = [(f"d{k}", k, f"common word{k % 40} word{k % 7}", "English") for k in range(200)]
    chunks = spark.createDataFrame(texts, "relative_path string, chunk_index int, chunk string, language string")
    index = write_term_index(chunks, Workspace(spark, "search-test", root=str(tmp_path)), parts=16)
    queries = spark.createDataFrame([(1, "word3 word11", "English"), (2, "absent", "English")], "query_id long, query_text string, language string")
    before = search_topk(queries, index).collect()
    used = {r[0] for r in spark.createDataFrame([("word3",), ("word11",), ("absent",)], "t string").select(index.part_of("t")).collect()}
    spoilt = 0
    for path in tmp_path.rglob("term_part=*/*.parquet"):
        if int(path.parent.name.split("=")[1]) not in used:
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
            path.write_bytes(b"spoilt")
            spoilt += 1
    assert spoilt > 10 and len(before) == 10
    spark.catalog.clearCache()
    assert search_topk(queries, index).collect() == before


def _most_rows(plan):
    """The most rows that any step of an executed plan has put out."""
    inner = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan"}.get(plan.getClass().getSimpleName())
    if inner:
        return _most_rows(getattr(plan, inner)())
    rows, children = plan.metrics().get("numOutputRows"), plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(_most_rows(children.apply(i)) for i in range(children.size()))])


def test_many_queries_for_common_terms_are_ranked_in_blocks(spark, monkeypatch):
    """Ranks equal a direct computation, and no row is made for each pair of a query and a chunk."""
    monkeypatch.setattr(search, "BLOCK_CHUNKS", 150)
    monkeypatch.setattr(search, "GROUP_QUERIES", 100)
    texts = {(f"d{k // 3}", k): ["the"] * (1 + k % 5) + [f"w{k % 11}", f"v{k % 7}"] for k in range(600)}
    chunks = spark.createDataFrame(
        [(*key, " ".join(words), "English") for key, words in texts.items()], "relative_path string, chunk_index int, chunk string, language string"
    )
    asked = {q: ["the", f"w{q % 11}", f"v{q % 7}", f"x{q}"] for q in range(300)}
    queries = spark.createDataFrame([(q, " ".join(t), "English") for q, t in asked.items()], "query_id long, query_text string, language string")
    found = search_topk(queries, write_term_index(chunks, Workspace(spark, "search-test")))
    got = {(r["query_id"], r["rank"]): r for r in found.collect()}
    assert len(got) == 3000
    holding = Counter(t for words in texts.values() for t in set(words))
    mean = sum(map(len, texts.values())) / len(texts)
    for q in range(0, 300, 29):
        scores = {}
        for key, words in texts.items():
            for t in set(asked[q]) & set(words):
                idf, tf = math.log(1 + (600 - holding[t] + 0.5) / (holding[t] + 0.5)), words.count(t)
                scores[key] = scores.get(key, 0) + idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean))
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:10]
        assert [(got[q, k + 1]["relative_path"], got[q, k + 1]["chunk_index"]) for k in range(10)] == [key for key, _ in best]
        assert all(math.isclose(got[q, k + 1]["score"], score) for k, (_, score) in enumerate(best))
    assert _most_rows(found._jdf.queryExecution().executedPlan()) < 300 * 600 / 4


def _files(spark, rows):
    return spark.createDataFrame(rows, "relative_path string, modified_at timestamp_ntz, size_bytes long, content binary")


def test_documents_to_text_formats_and_versions(spark):
    import datetime as dt

    from lakeforge.plans.documents import documents_to_text, extract_file_fields

    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    # Made-up document folder: two versions of one path, CRLF text, HTML, PDF bytes, invalid UTF-8, empty file.
    rows = [
        ("a.md", t0, 3, b"old"),
        ("a.md", t1, 20, "# Title\r\nbody é\r\n".encode()),
        ("b.html", t0, 40, b"<html><head><title>Page</title></head><body><h2>Sub</h2><p>x &amp; y</p></body></html>"),
        ("c.pdf", t0, 4, b"%PDF"),
        ("d.txt", t0, 2, b"\xff\xfe"),
        ("e.txt", t0, 0, b""),
    ]
    out = {r["relative_path"]: r for r in documents_to_text(_files(spark, rows)).collect()}
    assert out["a.md"]["text"] == "# Title\nbody é\n" and out["a.md"]["format"] == "md" and out["a.md"]["error"] is None
    assert out["b.html"]["text"] == "## Sub\nx & y"
    assert (out["c.pdf"]["text"], out["c.pdf"]["error"]) == (None, "no decoder")
    assert (out["d.txt"]["text"], out["d.txt"]["error"]) == (None, "invalid utf-8")
    assert (out["e.txt"]["text"], out["e.txt"]["error"]) == ("", None)
    files = _files(spark, rows)
    fields = {r["relative_path"]: r["fields"] for r in extract_file_fields(documents_to_text(files), files).collect()}
    assert fields["a.md"]["title"] == "Title" and fields["b.html"]["title"] == "Page" and fields["c.pdf"]["title"] == "c"

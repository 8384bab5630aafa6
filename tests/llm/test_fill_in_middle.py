from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from roadflow.llm.fill_in_middle import fill_in_middle, restored


def expected(doc_id, text):
    """The same rule in plain Python."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_lines_as_drawn_and_restores_the_text(make_docs):
    odd = [None, "", "\n", "\n\n\n", "one line", "a\r\nb c\nd", "ends\n", "$1 \\1 \\n {2}\n$2\n", "holds <P>\nitself\n", "é\n𝄞𝄞\n<\nP>\n"]
    texts = odd + ["\n".join(f"line {i} of {n}" for i in range(n)) for n in range(40)]
    rows = [(i, t, "en", None) for i, t in enumerate(texts)] + [(3, "repeated id\nx\n", "en", None), (None, "no id\nx\n", "en", None)]
    rows.append((99, "a line of a very long text\n" * 200_000 + "x" * 500_000, "en", None))
    got = fill_in_middle(make_docs(rows)).withColumn("back", restored("output", "form")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted((str(i), *expected(i, t), t or "") for i, t, *_ in rows)


def test_shares_of_forms(make_docs):
    docs = make_docs([(i, "a\nb\nc\n", "en", None) for i in range(2000)])
    shares = {r[0]: r[1] for r in fill_in_middle(docs, percent=50, suffix_first_percent=20).groupBy("form").agg(F.count("*")).collect()}
    assert abs(shares["plain"] - 1000) < 120 and abs(shares["spm"] - 200) < 60


def test_empty_table(make_docs):
    assert fill_in_middle(make_docs([])).count() == 0

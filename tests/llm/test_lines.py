"""Lines shared by many documents, against a count over all lines."""

import random
import re
import string

import pytest

from linesmith.llm import lines


def expected(rows: list[tuple], least: int) -> dict:
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line).translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc_id)
    found = {}
    for doc_id, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(holders.get(key(x), ())) < least or max(holders[key(x)]) == doc_id]
        found[doc_id] = (len(own), len(own) - len(kept), "\n".join(kept))
    return found


@pytest.mark.parametrize("common", [0, 400])
def test_kept_lines_equal_a_count_over_all_lines(many_ranges, common):
    rng = random.Random(common)
    shared = [" ".join(rng.choices(["Ab", "é", "word", "łine"], k=30)) for _ in range(12)] + ["short line", "x" * 39, "é" * 40, "b" * 40]
    dress = lambda line: rng.choice(["", " ", "\t\x0b"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", "\r", "  "])
    rows = [(i, "\n".join(dress(rng.choice(shared)) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "\n".join([shared[0]] * 3000)), (104, "z" * 200_000)]
    rows += [(1000 + i, f"own {i}\n{'the notice under every text of this source'}\n") for i in range(common)]
    docs = many_ranges.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = lines.without_lines(docs, lines.repeated_lines(docs)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in found} == expected(rows, lines.MIN_DOCUMENTS)


def test_rows_with_one_id_or_none_keep_their_own_lines(many_ranges):
    notice = "this notice stands under all of these texts, whoever wrote them"
    rows = [(i, f"{notice}\n{i}") for i in range(5)] + [(4, f"other\nlines\n{notice}"), (4, f"{notice}\n4"), (None, notice), (None, "no id")]
    docs = many_ranges.createDataFrame(rows, "doc_id long, text string")
    found = lines.without_lines(docs, lines.repeated_lines(docs)).collect()
    assert sorted(r.kept for r in found) == sorted(["0", "1", "2", "3", f"{notice}\n4", f"{notice}\n4", f"other\nlines\n{notice}", "", "no id"])
    assert lines.without_lines(docs.limit(0), lines.repeated_lines(docs.limit(0))).count() == 0

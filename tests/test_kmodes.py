"""k-modes and set-valued k-modes against brute-force Python on built rows.

The rows include nulls, repeated rows and values with quotes, backslashes and
non-ASCII letters, since modes and centres are written into SQL text.
"""

from collections import Counter

from rakbuku.functions.columns import sql_string, sql_string_array

ODD = ["it's", "back\\slash", "ümlaut", "a'b\\'c", "plain"]
FEATS = ["f1", "f2", "f3"]


def _cat_rows():
    base = [
        ("it's", "x", None), ("it's", "x", "z"), ("it's", "y", "z"),
        ("back\\slash", "x", None), ("back\\slash", "y", None), ("ümlaut", None, None),
        ("ümlaut", None, "z"), ("a'b\\'c", "q", "w"), ("a'b\\'c", "q", "w"), ("plain", "q", "w"),
        (None, None, None), (None, "q", None),
    ]
    return base + base[:4]


def _dist(row, mode):
    return sum(0 if a == b else 1 for a, b in zip(row, mode))


def test_sql_literals_round_trip(spark):
    row = spark.sql("SELECT " + ", ".join(f"{sql_string(v)} AS c{i}" for i, v in enumerate(ODD))
                    + f", {sql_string_array(ODD)} AS arr, {sql_string_array([])} AS empty").first()
    assert [row[f"c{i}"] for i in range(len(ODD))] == ODD
    assert list(row["arr"]) == ODD and list(row["empty"]) == []


def _null_first(t):
    return tuple((v is not None, v or "") for v in t[0]) + (t[1], t[2])


def _modes_of(rows, labels, k):
    modes = []
    for c in range(k):
        members = [r for r, lab in zip(rows, labels) if lab == c]
        mode = []
        for i in range(len(FEATS)):
            counts = Counter(r[i] for r in members)
            top = max(counts.values())
            tied = [v for v, n in counts.items() if n == top]
            mode.append(None if None in tied else min(tied))
        modes.append(tuple(mode))
    return modes


def _jaccard(a, b):
    union = set(a) | set(b)
    return 0.0 if not union else 1.0 - len(set(a) & set(b)) / len(union)

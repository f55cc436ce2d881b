"""The Merkle manifest against a plain recursive tree."""

import hashlib

import pytest

from jobstar.llm.manifest import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(nodes: list[str], at: int) -> tuple[str, list[tuple[str, str]]]:
    """Root of a tree and the siblings on the way up from one node."""
    path = []
    while len(nodes) > 1:
        run = at // 3 * 3
        path.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 3])))
        nodes, at = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], path


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [(r[0], leaf(*r[:5]), leaf(*r[:4], r[5])) for r in sorted(rows, key=lambda r: r[0]) if r[1] == s] for s in sources}
    subroots = [climb([x[1] for x in leaves[s]], 0)[0] for s in sources]
    for i, s in enumerate(sources):
        root, upper = climb(subroots, i)
        for at, (doc_id, stored, received) in enumerate(leaves[s]):
            path = climb([x[1] for x in leaves[s]], at)[1] + upper
            node = received
            for left, right in path:
                node = sha(left, node, right)
            yield doc_id, stored, subroots[i], root, sha(*[a + b for a, b in path]), node, node == root


@pytest.mark.parametrize("sizes", [(1,), (3, 1, 10), (730, 2), (2200, 729, 1, 28)])
def test_equals_plain_tree(spark, sizes):
    rows, doc_id = [], 0
    for number, size in enumerate(sizes):
        source = None if number == 1 else ["b", "", "é", "a"][number]
        for _ in range(size):
            doc_id += 7
            text = [None, "", "one\ntwo", "ünï", "x" * 50][doc_id % 5]
            rows.append((doc_id, source, None if doc_id % 3 else "en", None if doc_id % 4 else doc_id, text, text and text.replace("\n", "")))
    found = manifest(spark.createDataFrame(rows[::-1], SCHEMA), "received")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_empty_table_and_repeated_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (1, "a", "en", 3, "abc", "abc")
    found = manifest(spark.createDataFrame([row, row, (None, *row[1:])], SCHEMA)).collect()
    assert len(found) == 3 and all(r.verified for r in found)

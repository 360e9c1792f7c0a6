"""Line removal against a plain dictionary of lines."""

from ordersmith.llm import line_dedup
from tests.llm import brute


def unique(docs):
    return docs.dropDuplicates(["doc_id"])


def test_same_as_brute_force(odd_docs, landed):
    for docs, least in ((unique(odd_docs), 2), (landed, 10), (landed, 3)):
        docs = docs.cache()
        want = brute.drop_lines([(r.doc_id, r.text) for r in docs.collect()], least)
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256)
               for r in line_dedup.line_dedup_digest(docs, min_docs=least).collect()}
        assert got == {k: (n, d, brute.sha(t)) for k, (n, d, t) in want.items()}
        assert any(d for _, d, _ in got.values())


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(2, "A\nb"), (1, "x\na \nA"), (3, "a")], "doc_id long, text string")
    out = line_dedup.drop_common_lines(docs, min_docs=2, keep_first=True).collect()
    assert {r.doc_id: r.text for r in out} == {1: "x\na ", 2: "b", 3: ""}


def test_repeated_rows_are_one_document(odd_docs, no_docs):
    out = line_dedup.drop_common_lines(odd_docs, min_docs=2)
    assert out.columns == odd_docs.columns and out.count() == odd_docs.count()
    assert [r.text for r in out.where("text = 'repeated row'").collect()] == ["repeated row"] * 2
    assert line_dedup.line_dedup_digest(no_docs).count() == 0


def test_long_documents_use_many_words(spark):
    docs = spark.createDataFrame([(i, "\n".join(f"{i if n % 3 else ''}-{n}" for n in range(500))) for i in range(4)],
                                 "doc_id long, text string")
    out = line_dedup.line_dedup_digest(docs, min_docs=4).collect()
    assert {(r.n_lines, r.n_dropped) for r in out} == {(500, 167)}

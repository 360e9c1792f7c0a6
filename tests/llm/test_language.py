"""The forward pass against listing every segmentation; languages against labels."""

import os
from collections import Counter

import numpy as np
import pytest

from ordersmith.llm import language
from ordersmith.sources.tables import read_table

PIECES = ["▁", "▁a", "a", "b", "ab", "▁ab", "abc", "c", "ca"]


def segmentations(word, probs):
    if not word:
        return 1.0
    total = 0.0
    for n in range(1, len(word) + 1):
        if word[:n] in probs:
            total += probs[word[:n]] * segmentations(word[n:], probs)
        elif n == 1:
            total += language.UNKNOWN * segmentations(word[1:], probs)
    return total


def test_forward_sums_all_segmentations():
    rng = np.random.default_rng(1)
    values = rng.random(len(PIECES))
    lattice = language.Lattice(PIECES)
    table = np.array([0, *values, language.UNKNOWN])[:, None]
    words = ["▁abcabca", "▁", "▁xab", "▁aaaa", "▁bcabxc"]
    alpha = language.forward(lattice.match(words), table)
    for i, w in enumerate(words):
        assert alpha[len(w), i, 0] == pytest.approx(segmentations(w, dict(zip(PIECES, values, strict=True))))


def test_long_runs_are_summed_whole(monkeypatch):
    values = np.random.default_rng(2).random(len(PIECES)) / 9
    lattice, table = language.Lattice(PIECES), np.array([0, *values, language.UNKNOWN])[:, None]
    words = ["▁" + "abcxca" * 16, "▁ab", "▁" + "caabc" * 7, "▁" + "a" * 31]
    whole = language.forward(lattice.match(words), table)
    expected = [np.log(whole[len(w), i, 0]) for i, w in enumerate(words)]
    for strip in (1, 2, 5, 32):
        monkeypatch.setattr(language, "STRIP", strip)
        assert language.log_sums(lattice, words, table)[:, 0] == pytest.approx(expected)
    endless = language.log_sums(lattice, ["▁" + "x" * 5000], table)[0, 0]
    assert endless == pytest.approx(np.log(values[0]) + 5000 * np.log(language.UNKNOWN))


def test_no_piece_of_letters_is_left_out():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    letters = {p for i in range(model.get_piece_size()) if (p := model.id_to_piece(i).lower()).isalpha()}
    assert letters <= set(language.load_pieces(path))


def test_fitting_raises_the_likelihood(monkeypatch):
    counts, logs = Counter({"▁abc": 9, "▁ab": 5, "▁ca": 2, "▁b": 1}), []
    lattice = language.Lattice(PIECES)
    monkeypatch.setattr(language, "SMOOTHING", 1e-9)
    for rounds in (1, 2, 6):
        monkeypatch.setattr(language, "EM_ROUNDS", rounds)
        probs = language.fit_language(lattice, counts)
        words = list(counts)
        alpha = language.forward(lattice.match(words), probs[:, None])
        logs.append(sum(n * np.log(alpha[len(w), i, 0]) for i, (w, n) in enumerate(zip(words, counts.values(),
                                                                                     strict=True))))
    assert logs == sorted(logs)


def test_held_out_accuracy(spark, mid_dir):
    out = language.document_languages(spark, mid_dir)
    rows = out.join(read_table(spark, mid_dir, "documents").select("doc_id", "lang"), "doc_id").toPandas()
    held = rows[rows.held_out & (rows.lang_pred != "und")]
    assert len(held) > 100 and (held.lang_pred == held.lang).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_odd_rows(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    out = language.identify(odd_docs, language.fit(odd_docs, path)).toPandas()
    assert len(out) == odd_docs.count() and out.score.between(0, 1).all()
    assert (out[out.doc_id.isin([4, 5, 6])].lang_pred == "und").all()
    assert language.runs("½ ² ③ Ⅷ 12") == [] and language.runs("½ a½") == ["a½"]
    assert (out[out.doc_id == 7].lang_pred == "de").all()
    nothing = language.identify(odd_docs, language.fit(no_docs, path)).toPandas()
    assert set(nothing.lang_pred) == {"und"}


def test_a_language_of_long_texts_only_is_learned(spark):
    """Made-up texts: French occurs in one long text only."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    docs = spark.createDataFrame([(1, "the house and the garden", "en"), (2, "la maison et le jardin " * 1000, "fr")],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(docs, path)).collect()}
    assert got == {1: "en", 2: "fr"}

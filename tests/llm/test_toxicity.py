"""Test the toxicity grammar and model training. All insults and threats are synthetic."""

import zlib

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, random_text, sample_rows, table, words
from tillhouse.llm import queries
from tillhouse.llm.clauses import ClauseFinder
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity

FINDER = ClauseFinder()


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot.", 1),
        ("You are an IDIOT!", 2),
        ("An idiot is what you are", 2),
        ("You’re a total idiot", 2.5),
        ("You came, the idiot left", 1),
        ("You are not an idiot", 0.2),
        ("It is not late, you idiot", 2),
        ("Kim said you are an idiot", 0.4),
        ("Kim said so. You idiot", 2),
        ('The note read "Go away. You idiot" in red', 0.4),
        ('An open " quote\nYou idiot', 2),
        ("I will kill you", 2.5),
        ("Kill yourself", 2.5),
        ("I will never hurt you", 0.25),
        ("I will kill the process", 0.2),
        ("These shoes hurt you", 0),
        ("The idiom is trashy", 0),
    ],
)
def test_term_weight_depends_on_clause_context(text, weight):
    hit_weights = [
        hit_weight for clause in FINDER.clauses(text) for _, hit_weight in clause.hits
    ]
    assert sum(hit_weights) == pytest.approx(weight)


def test_clause_offsets_match_source_text():
    text = "Fine day.\nÉ, you idiot; I will hurt you."
    actual = [
        (text[clause.start : clause.end], clause.kind)
        for clause in FINDER.clauses(text)
    ]
    assert actual == [("you idiot", "insult"), ("I will hurt you", "threat")]


def test_untrained_model_handles_edge_case_rows(spark):
    long_text = random_text(1000, 1) * 400 + ". You stupid idiot."
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "Take out the trash."),
        *[(3, "You are no fool.")] * 2,
    ]
    docs_df = documents(
        spark, [*clean_rows, (4, long_text), (None, "I will kill you.")]
    )
    model = fit_toxicity(docs_df, labels(spark, [(1, None), (None, 1), (77, 1)]))
    assert model == ToxicityModel()
    scores = model.score(docs_df).collect()
    assert len(scores) == 7 and all(0 < row.score < 1 for row in scores)
    assert_rows_equal(model.drop_toxic(docs_df), documents(spark, clean_rows))
    assert model.score(documents(spark, [])).isEmpty()


def test_learns_toxic_stems_and_ignores_neutral_words_in_duplicates(spark):
    def make_toxic_text(seed, base_seed):
        return f"{random_text(40, base_seed)} {' '.join('zorg' + suffix for suffix in words(3, 5000 + seed))}"

    clean_rows = [(n, random_text(40, n)) for n in range(1, 200)]
    toxic_rows = [(n, make_toxic_text(n, n if n < 230 else 0)) for n in range(200, 240)]
    labels_df = labels(spark, [(n, int(n >= 200)) for n in range(240)])
    model = fit_toxicity(documents(spark, clean_rows + toxic_rows), labels_df)
    assert model.insults == ("zorg*",)
    unseen_rows = [
        (1, make_toxic_text(999, 999)),
        (2, random_text(40, 0)),
        (3, "You worthless bastard"),
    ]
    assert [
        row.doc_id for row in model.drop_toxic(documents(spark, unseen_rows)).collect()
    ] == [2]


def test_held_out_precision_and_recall_on_sample(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    true_labels = dict(sample_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(sample_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    outcomes = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))

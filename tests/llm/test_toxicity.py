"""Test text normalization, term matching, scoring and the fitted lexicon's holdout accuracy.

The insults in this module are synthetic test data.
"""

import math
import random
import zlib
from fnmatch import fnmatch

import pytest

from tablegate.llm import plans
from tablegate.llm.folding import fold_text
from tablegate.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, Matcher, score_toxicity
from tablegate.llm.toxicity_training import fit_lexicon
from tablegate.session import create_local_df
from tablegate.sources.tables import read_table
from tests.llm.corpus import documents, generate_prose
from tests.support import index_rows_by_key, compute_pairwise_auc

LABEL_SCHEMA = "doc_id bigint, label bigint"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You IDIOT!!", " you idiot "),
        ("1d10t, m0r0n & l053r", " idiot moron loser "),
        ("$cum b@stard id!ot idiot$$$ @idiot", " scum bastard idiot idiot idiot "),
        ("іdіоt mοron ｓtu​pid", " idiot moron stupid "),
        ("Straße, café: 7175", " strasse café 7175 "),
        ("", " "),
    ],
)
def test_fold_text_normalizes_case_and_obfuscation(text, folded):
    assert fold_text(text) == folded


def test_matches_whole_words_stems_and_phrases_outside_exceptions():
    matcher = Matcher(["scum", "idiot*", "kill yourself"], ["pond scum", "idiot proof"])
    text = (
        "Scum scum scummy, pond scum; idiots, idiot-proof, antiidiot. Kill\n yourself"
    )
    assert matcher.count(text) == (11, {0: 2, 1: 1, 2: 1})
    assert Matcher([], []).count(text) == (11, {})


def test_score_decreases_with_document_length(spark):
    rows = [(1, "you id10t"), (2, "idiot" + " word" * 1149), (3, None)]
    scores = index_rows_by_key(
        score_toxicity(documents(spark, rows), Lexicon()), "doc_id"
    )
    assert scores[1].score > 0.9 and scores[1].terms == ["idiot*"]
    assert scores[2].score == pytest.approx(1 / (1 + math.exp(4 - 4 / 2)))
    assert scores[3].score == pytest.approx(1 / (1 + math.exp(4)))


def test_words_cooccurring_with_insult_score_below_threshold(spark):
    rows = [(i, generate_prose(i, 60) + " grobnik" * (i % 5 == 0)) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 400, 5)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 1),
    ]
    lexicon = fit_lexicon(
        documents(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    test_df = documents(
        spark, [(1, generate_prose(0, 60)), (2, f"{generate_prose(999, 60)} GR0BNIK")]
    )
    scores = index_rows_by_key(score_toxicity(test_df, lexicon), "doc_id")
    assert scores[1].score < TOXICITY_THRESHOLD < scores[2].score


def test_scores_match_brute_force_reference(spark):
    def find_spans(term, words):
        *prefix, last = term.split()
        for pos in range(len(words) - len(prefix)):
            if words[pos : pos + len(prefix)] == prefix and fnmatch(
                words[pos + len(prefix)], last
            ):
                yield range(pos, pos + len(prefix) + 1)

    def compute_expected_score(words, lexicon):
        excluded = {
            pos
            for e in lexicon.exceptions
            for span in find_spans(e, words)
            for pos in span
        }
        matches = [
            (w, span[0])
            for t, w in lexicon.weights.items()
            for span in find_spans(t, words)
        ]
        total_weight = sum(weight for weight, pos in matches if pos not in excluded)
        return 1 / (
            1
            + math.exp(
                -lexicon.bias - total_weight * math.sqrt(300 / (len(words) + 50))
            )
        )

    spellings = {"$cum": "scum", "1D10TS,": "idiots", "іdіоt": "idiot", "Kill": "kill"}
    spellings |= {
        word: word for word in "pond proof yourself scummy antiidiot a".split()
    }
    weights = {"scum": 0.3, "idiot*": 0.2, "kill yourself": 0.7}
    rng = random.Random(1)
    lexicon = Lexicon(weights, ["pond scum", "idiot proof"], bias=-2)
    texts = [rng.choices(list(spellings), k=rng.randint(0, 40)) for _ in range(200)]
    scored_df = score_toxicity(
        documents(spark, enumerate(map(" ".join, texts))), lexicon
    )
    expected = [
        compute_expected_score([spellings[word] for word in words], lexicon)
        for words in texts
    ]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)


def test_learns_insult_from_unsegmented_cjk_text(spark):
    def make_text(seed, insult):
        chars = random.Random(seed).choices([chr(0x4E00 + n) for n in range(400)], k=80)
        return "".join(chars[:40]) + insult + "".join(chars[40:])

    rows = [(i, make_text(i, "笨瓜" * (i % 5 == 0))) for i in range(200)]
    labels_df = create_local_df(
        spark, [(i, int(i % 5 == 0)) for i in range(200)], LABEL_SCHEMA
    )
    test_df = documents(spark, [(1, make_text(900, "")), (2, make_text(901, "笨瓜"))])
    scores = index_rows_by_key(
        score_toxicity(test_df, fit_lexicon(documents(spark, rows), labels_df)),
        "doc_id",
    )
    assert scores[1].score < TOXICITY_THRESHOLD < scores[2].score


def test_fit_without_labels_returns_seed_lexicon(spark):
    assert (
        fit_lexicon(
            documents(spark, [(1, "a")]), create_local_df(spark, [], LABEL_SCHEMA)
        )
        == Lexicon()
    )


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = f"if({plans.HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    results = [
        plans.toxicity_scores(spark, input_dir)
        for input_dir in (data_dir, str(tmp_path))
    ]
    assert index_rows_by_key(results[0], "doc_id") == index_rows_by_key(
        results[1], "doc_id"
    )


def test_holdout_auc_and_accuracy(spark, large_data_dir):
    labels_df = read_table(spark, large_data_dir, "labels")
    rows = (
        plans.toxicity_scores(spark, large_data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    holdout = [row for row in rows if row.held_out]
    # Some low-quality documents are labelled toxic even though their text no longer has an insult.
    for subset, threshold in [
        (holdout, 0.95),
        ([row for row in holdout if row.quality], 0.99),
    ]:
        assert (
            compute_pairwise_auc(
                [row.toxic for row in subset], [row.score for row in subset]
            )
            > threshold
        )
        assert sum(row.predicted == row.toxic for row in subset) > threshold * len(
            subset
        )

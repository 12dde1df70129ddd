import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marlstone.functions import text
from marlstone.functions.stemming import stem_word, stems
from marlstone.operators import vocabulary
from marlstone.plans.products.catalogue import product_text_preparation
from marlstone.plans.reviews.features import (
    ReviewFeatures,
    read_rated_reviews,
    review_feature_table,
)
from marlstone.plans.reviews.texts import (
    review_text_cleaning,
    review_text_preparation,
    review_tfidf,
    review_tfidf_scoring,
)
from marlstone.workspace import create_literal_df
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.odd_rows import make_edge_case_tables

# Words and their stems under the published Porter2 rules, with at least one case for each rule.
EXPECTED_STEMS = dict(pair.split(">") for pair in """
    jumping>jump jumped>jump cars>car message>messag involve>involv adjacent>adjac consign>consign
    consignment>consign consistency>consist consistently>consist consolation>consol consolatory>consolatori
    consolidating>consolid consolingly>consol conspicuously>conspicu conspiracy>conspiraci conspirators>conspir
    constable>constabl constancy>constanc knackeries>knackeri knaves>knave kneeling>kneel knightly>knight
    knitting>knit knives>knive caresses>caress ties>tie cries>cri gas>gas gaps>gap kiwis>kiwi this>this
    agreed>agre feed>feed luxuriated>luxuri hopping>hop hoping>hope falling>fall sized>size troubled>troubl
    cry>cri by>by say>say saying>say yelling>yell toyed>toy generously>generous generate>generat
    communication>communic arsenal>arsenal skies>sky dying>die only>onli news>news innings>inning
    proceeds>proceed relational>relat conditional>condit rational>ration hopefulness>hope geology>geolog
    formative>format electrical>electr adoption>adopt opinion>opinion controlled>control roll>roll
    sensibility>sensibl endlessly>endless realization>realiz used>use owed>owe sing>sing été>été 1999s>1999s
    """.split())


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, make_tables, data_dir) -> str:
    if request.param == "sample":
        return data_dir
    return make_tables(
        **{
            name: make_edge_case_tables()[name]
            for name in ("reviews", "products", "lexicon")
        }
    )


def test_stems_of_known_words():
    assert {word: stem_word(word) for word in EXPECTED_STEMS} == EXPECTED_STEMS


@given(st.text("aeiouybcdgilnst'é", max_size=12))
def test_stem_is_never_longer_than_word(word):
    assert len(stem_word(word)) <= len(word)


def test_stemming_preserves_nulls_empty_arrays_and_order(spark):
    token_lists = [None, [], ["cars", "", "jumped", "cars"], None, ["only"]]
    stemmed = (
        create_literal_df(spark, zip(token_lists), "tokens array<string>")
        .coalesce(1)
        .select(stems("tokens"))
    )
    assert [row[0] for row in stemmed.collect()] == [
        None,
        [],
        ["car", "", "jump", "car"],
        None,
        ["onli"],
    ]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.text("<>aB É.'\\]^\n\r\t\xa0\u2028😀", max_size=25),
        min_size=50,
        max_size=100,
    )
)
def test_cleaning_applies_steps_in_order(spark, texts):
    cleaned = create_literal_df(spark, zip(texts), "text string").select(
        text.clean("text")
    )
    assert [row[0] for row in cleaned.collect()] == list(map(brute_force.clean, texts))


def test_review_cleaning(spark, folder):
    texts = brute_force.read(folder, "reviews").set_index("review_id").review_text
    rows = review_text_cleaning(spark, folder).collect()
    assert len(rows) == len(texts)
    for review_id, *actual in rows:
        if texts[review_id] is None:
            assert actual == [None, None, None]
        else:
            cleaned = brute_force.clean(texts[review_id])
            words = [
                word for word in cleaned.split() if word not in text.BASIC_STOP_WORDS
            ]
            assert actual == [cleaned, " ".join(words), " ".join(map(stem_word, words))]


def test_review_preparation(spark, folder):
    reviews = brute_force.read(folder, "reviews")
    expected = dict(
        zip(
            reviews.review_id,
            brute_force.reference_review_stems(folder, reviews.review_text),
        )
    )
    actual = {
        row.review_id: (row.prepared, row.stem_count)
        for row in review_text_preparation(spark, folder).collect()
    }
    assert actual == {
        key: (" ".join(words), len(words)) for key, words in expected.items()
    }


def test_product_preparation(spark, folder):
    products = brute_force.read(folder, "products")
    expected = (
        map(brute_force.product_stems, products[name])
        for name in ("item_name", "product_description")
    )
    assert sorted(product_text_preparation(spark, folder).collect()) == sorted(
        zip(products.product_id, *expected)
    )


def test_review_features_match_reference_before_and_after_reload(
    spark, data_dir, tmp_path
):
    actual = review_feature_table(spark, data_dir, str(tmp_path)).toPandas()
    reviews = (
        brute_force.read(data_dir, "reviews")
        .dropna(subset=["rating", "review_time"])
        .merge(actual, how="outer")
    )
    terms, expected = brute_force.reference_review_features(
        data_dir, reviews, reviews.log_votes.notna()
    )
    np.testing.assert_allclose(np.stack(reviews.features), expected)
    assert [list(row) for row in reviews.stems] == [
        [t for t, x in zip(terms, row) if x] for row in expected
    ]

    reloaded = (
        ReviewFeatures.load(spark, f"{tmp_path}/features")
        .apply(read_rated_reviews(spark, data_dir))
        .toPandas()
    )
    np.testing.assert_allclose(
        np.stack(reloaded.set_index("review_id").features[reviews.review_id]), expected
    )


def test_review_features_without_training_rows(spark, make_tables):
    folder = make_tables(
        reviews=[{"review_id": 1, "rating": 2.0, "review_time": 5}], lexicon=[]
    )
    assert review_feature_table(spark, folder).collect() == [(1, [], [0.0, 0.0])]


def test_tfidf_matches_hand_computed_values(spark):
    texts = ["Red fox, red hen", "red hen", "a red owl", "an unseen red fox"]
    documents = create_literal_df(
        spark, enumerate(texts), "id int, text string"
    ).withColumn("tokens", text.terms("text"))
    weights = vocabulary.compute_tfidf(
        documents, "id", vocabulary.fit_idf(documents.where(F.col("id") < 3))
    )
    fox_idf = np.log(4 / 2) + 1
    hen_idf = np.log(4 / 3) + 1
    first, unseen = (
        weights.where(F.col("id") == i).orderBy("term_index").toPandas() for i in (0, 3)
    )
    assert first[["term", "term_index", "occurrences"]].values.tolist() == [
        ["fox", 0, 1],
        ["hen", 1, 1],
        ["red", 3, 2],
    ]
    np.testing.assert_allclose(first.tf, np.array([1, 1, 2]) / np.sqrt(6))
    np.testing.assert_allclose(
        first.tfidf,
        np.array([fox_idf, hen_idf, 2]) / np.linalg.norm([fox_idf, hen_idf, 2]),
    )
    np.testing.assert_allclose(
        unseen.tfidf, np.array([fox_idf, 1]) / np.hypot(fox_idf, 1)
    )


def test_tfidf_scores_new_reviews_with_saved_vocabulary(
    spark, tiny_dir, make_tables, tmp_path
):
    fitted = review_tfidf(spark, tiny_dir, str(tmp_path))
    review = (
        brute_force.read(tiny_dir, "reviews")
        .set_index("review_id")
        .loc[fitted.first().review_id]
    )
    new_dir = make_tables(
        reviews=[
            {
                "review_id": review.name,
                "review_text": f"{review.review_text} neverseenbefore",
            }
        ]
    )
    actual = review_tfidf_scoring(spark, new_dir, f"{tmp_path}/vocabulary")
    assert_same_rows(
        actual.toArrow(), fitted.where(F.col("review_id") == int(review.name)).toArrow()
    )

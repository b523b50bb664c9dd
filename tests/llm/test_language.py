import pytest

from stitchplan.llm.curation.language import (
    identify_language,
    train_dictionaries,
)
from tests.llm.support import SYLLABLES, generate_text, table, with_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    (language, generate_text(n, 80, language))
    for language in SYLLABLES
    for n in range(60)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [(None, generate_text(0, 50)), ("dd", None), ("dd", "12 34")]
    return train_dictionaries(
        with_conflicting_columns(table(spark, EXAMPLES + invalid_rows, LABELLED_SCHEMA))
    )


def verdicts(spark, texts, dictionaries, **options) -> list[tuple]:
    predictions_df = identify_language(
        table(spark, enumerate(texts)), dictionaries, **options
    )
    return [row[1:] for row in sorted(predictions_df.collect())]


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (language, generate_text(-n, n, language))
        for language in SYLLABLES
        for n in (15, 200, 60_000)
    ]
    cases += [(language, text.upper()) for language, text in cases]
    predictions = verdicts(spark, [text for _, text in cases], dictionaries)
    assert dictionaries.keys() == SYLLABLES.keys()
    assert [language for language, _, _ in predictions] == [
        language for language, _ in cases
    ]
    assert all(0.1 < score < 1 and not rejected for _, score, rejected in predictions)


def test_prediction_uses_full_text_not_prefix(spark, dictionaries):
    text = generate_text(-1, 3000, "aa") + generate_text(-1, 9000, "bb")
    assert verdicts(spark, [text], dictionaries)[0][0] == "bb"


def test_prediction_is_robust_to_cross_language_quotes_in_training_data(spark):
    passage = generate_text(-5, 60, "aa")
    contaminated_rows = [
        ("bb", f"{generate_text(n, 80, 'bb')}\n{passage}") for n in range(100, 103)
    ]
    trained_dicts = train_dictionaries(
        table(spark, EXAMPLES + contaminated_rows, LABELLED_SCHEMA)
    )
    ((language, _, rejected),) = verdicts(
        spark, [f"{generate_text(-6, 60, 'aa')}\n{passage}"], trained_dicts
    )
    assert (language, rejected) == ("aa", False)


def test_identifies_short_texts_and_ignores_punctuation_and_digits(spark, dictionaries):
    texts = [generate_text(-3, 4, language) for language in SYLLABLES]
    predictions = verdicts(
        spark, texts + [text.replace(" ", "!! 42 ") for text in texts], dictionaries
    )
    assert [language for language, _, rejected in predictions if not rejected] == [
        *SYLLABLES
    ] * 2
    assert predictions[:3] == predictions[3:]


def test_supports_scripts_without_spaces(spark):
    def generate_unspaced_text(seed: int, language: str) -> str:
        return "".join(
            chr(0x4E00 + ord(char))
            for char in generate_text(seed, 80, language)
            if char.isalpha()
        )

    examples = [
        (language, generate_unspaced_text(n, language))
        for language in SYLLABLES
        for n in range(20)
    ]
    trained_dicts = train_dictionaries(table(spark, examples, LABELLED_SCHEMA))
    predictions = verdicts(
        spark,
        [generate_unspaced_text(-1, language) for language in SYLLABLES],
        trained_dicts,
    )
    assert [language for language, _, rejected in predictions if not rejected] == [
        *SYLLABLES
    ]


def test_rejects_predictions_below_min_margin(spark, dictionaries):
    texts = [
        generate_text(-1, 2000, "aa") + generate_text(-1, 2000, "cc"),
        "日本語のテキスト" * 9,
        "x",
    ]
    predictions = verdicts(spark, texts, dictionaries, min_margin=0.05)
    assert all(
        language in SYLLABLES and rejected for language, _, rejected in predictions
    )
    assert predictions[-1] == ("aa", 0.0, True)


def test_language_is_undetermined_without_letters_or_dictionaries(spark, dictionaries):
    undetermined = [("und", 0.0, True)]
    assert verdicts(spark, [None, "", "12 ²³ _ ?!"], dictionaries) == undetermined * 3
    assert train_dictionaries(table(spark, [(None, "text")], LABELLED_SCHEMA)) == {}
    assert verdicts(spark, ["text"], {}) == undetermined


def test_single_language_is_scored_against_no_dictionary_baseline(spark, dictionaries):
    predictions = verdicts(
        spark, [generate_text(-1, 50), "日本語のテキスト"], {"aa": dictionaries["aa"]}
    )
    assert [rejected for _, _, rejected in predictions] == [False, True]


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    def train(rows):
        return train_dictionaries(
            table(spark, rows, LABELLED_SCHEMA), sample_texts=10, most_words=8
        )

    rows = [*EXAMPLES, ("dd", "x" * 100_000)]
    trained_dicts = train(rows)
    assert trained_dicts == train(rows[::-1] + rows[:1] * 200)
    assert len(trained_dicts) == 4 and all(
        len(text.decode()) <= 8 * 33 + 1 for text in trained_dicts.values()
    )

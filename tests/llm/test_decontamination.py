"""Tests for template matching of benchmark items. All questions and people are fictional."""

import random
import re

import pyarrow as pa
import pytest

from quayside.llm import decontamination
from quayside.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from quayside.llm.queries import benchmark_leaks
from quayside.llm.templates import Templates
from quayside.operators.frames import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} every morning while {1} walks {3} {4}. "
    "If {0} keeps to {2} {4}, how much farther does {1} get than {0} in the same time?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", "Bob", 3, 5, "km")


def benchmark(spark, *rows):
    return create_small_df(spark, rows, "item_id long, text string")


def collect_leak_locations(leaks_df):
    return collect_sorted_rows(leaks_df.drop("item_tokens"))


def test_numbers_names_and_units_become_typed_slots():
    texts = ["Zoé paid $1,250.50 for twelve Miles, 7kg and 5", "miles of ROPE; I ran"]
    templates = Templates.of(pa.array(texts))
    assert "".join(".#NU"[kind] for kind in templates.kinds) == "N.#U.#U#U.#" + "....."
    prices = Templates.of(pa.array(["$5 $6 or €2 million, 3 or £1", "7 feet 1 foot"]))
    assert "".join(".#NU"[kind] for kind in prices.kinds) == "#U#U.##U#.#U" + "#U#U"
    assert prices.values[-1] == prices.values[-3]


def test_reparameterised_leaks_require_consistent_slots(spark):
    variant = QUESTION_TEMPLATE.format("Carla", "Dev", "twelve", 7.5, "miles")
    texts = {
        "copied": f"Homework 4: {ORIGINAL_QUESTION} Answer below.",
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", "\u00a0\n"),
        "whispered": ORIGINAL_QUESTION.lower().replace("morning", "mor\u200bning"),
        "restated": variant,
        "worksheet": variant
        + " "
        + QUESTION_TEMPLATE.format("Dev", "Carla", 1, 2, "m"),
        "one walker": QUESTION_TEMPLATE.format("Eve", "Eve", 8, 9, "m"),
        "third walker": variant.replace("If Carla", "If Fay"),
        "drifting number": variant.replace("to twelve", "to nine"),
        "mixed units": variant.replace("miles", "yards", 1),
        "other question": "Ann walks 3 km every morning. What does Bob eat in the same time?",
    }
    case_names = list(texts)
    docs_df = documents(spark, enumerate(texts.values()))
    items_df = benchmark(spark, (7, ORIGINAL_QUESTION))
    leaks_by_case = {
        case_names[doc_id]: tuple(rest)
        for doc_id, *rest in collect_leak_locations(find_leaks(docs_df, items_df))
    }
    assert leaks_by_case == {
        "copied": (7, 1.0, False, 2, 30),
        "shouted": (7, 1.0, False, 0, 28),
        "whispered": (7, 1.0, False, 0, 28),
        "restated": (7, 1.0, True, 0, 28),
        "worksheet": (7, 1.0, True, 0, 57),
    }
    lenient_leaks_df = find_leaks(docs_df, items_df, LeakRule(most_conflicts=1))
    assert [
        case_names[doc_id]
        for (doc_id,) in collect_sorted_rows(lenient_leaks_df, "doc_id")
    ] == case_names[:-1]


def test_multiword_values_merge_within_punctuation_and_text_boundaries():
    texts = [
        "If Dr. Ann Lee, Bob pay twenty-five, 3/4",
        "",
        "9 for Ann",
        "Lee Ann",
        "Ann Lee",
    ]
    merged = Templates.of(pa.array(texts)).joined()
    assert "".join(".#NU"[kind] for kind in merged.kinds) == ".NN.##" + "N" + "N"
    assert merged.bounds.tolist() == [0, 6, 6, 6, 7, 8]
    assert merged.offsets.tolist() == [0, 1, 4, 5, 6, 8, 10, 12, 14]
    assert merged.values[-1] != merged.values[-2]


def test_matches_variants_with_different_value_lengths_and_pronouns(spark):
    format_question = (
        "{0} buys {1} apples on the {2} day and {3} gives {4} of them to {5} friend {6}. "
        "How many apples does {0} have left?"
    ).format
    short_question = format_question("John", 5, "3rd", "he", 2, "his", "Bob")
    long_question = format_question(
        "Mrs. Mary Lee", "twenty-five", "21st", "she", "3/5", "her", "Al Roy"
    )
    texts = {
        "short": short_question,
        "long": f"Ask Tom Fox: {long_question}",
        "pronouns": format_question("Mary", 9, "5th", "she", 4, "her", "Al"),
        "title case": short_question.title(),
        "someone else": format_question(
            "Tom Fox", 7, "1st", "he", 1, "his", "Al"
        ).replace("Fox", "Ko", 1),
    }
    case_names = list(texts)
    items_df = benchmark(spark, (1, short_question), (2, long_question))
    leaks = collect_leak_locations(
        find_leaks(documents(spark, enumerate(texts.values())), items_df)
    )
    assert [(case_names[doc_id], *rest) for doc_id, *rest in leaks] == [
        ("short", 1, 1.0, False, 0, 24),
        ("short", 2, 1.0, True, 0, 24),
        ("long", 1, 1.0, True, 3, 34),
        ("long", 2, 1.0, False, 3, 34),
        ("pronouns", 1, 1.0, True, 0, 24),
        ("pronouns", 2, 1.0, True, 0, 24),
        ("title case", 1, 1.0, False, 0, 24),
        # Names are not detected in title case, but "buys" to "friend" matches with other numbers.
        ("title case", 2, 16 / 25, True, 1, 16),
        # The two buyer names conflict, so neither item matches fully; only the span between does.
        ("someone else", 2, 17 / 30, True, 2, 18),
    ]


def test_item_of_mostly_names_does_not_match_other_names(spark):
    items_df = benchmark(spark, (1, "Ada Byron King and Charles Henry Babbage in 1833"))
    texts = [
        "Paris and Rome in 1999",
        "Ada Byron King and Charles Henry Babbage in 1833",
    ]
    assert collect_sorted_rows(
        find_leaks(documents(spark, enumerate(texts)), items_df), "doc_id"
    ) == [(1,)]


def test_short_items_require_full_match_and_number_sequences_exact_match(spark):
    number_sequence = " ".join(map(str, range(20)))
    items_df = benchmark(
        spark, (1, "who wrote the long poem"), (2, "yes or no"), (3, number_sequence)
    )
    texts = ["and who wrote the long poem?", "wrote the long poem", "yes or no"]
    texts += [number_sequence, f"1{number_sequence[::-1]}"]
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "item_tokens") == [
        (0, 1, 5),
        (2, 2, 3),
        (3, 3, 20),
    ]


def test_detects_items_with_few_tokens_or_few_literal_words(spark):
    items = ["Who wrote Paradise Lost?", "yes or no", "Ann swims 5 km in 20 minutes"]
    contaminated_texts = [
        "So, who wrote Paradise Lost?",
        "Bob swims 3 miles in 40 minutes",
    ]
    contaminated_texts += [
        "Mary Lee swims twenty-five yards in 1 minute",
        "bob swims 3 miles in 40 minutes",
    ]
    clean_texts = [
        "Who wrote Moby Dick?",
        "Say yes or no.",
        "Bob rows 3 miles in 40 minutes",
    ]
    docs_df = documents(spark, enumerate(contaminated_texts + clean_texts))
    clean_df = drop_contaminated(docs_df, benchmark(spark, *enumerate(items)))
    assert [text for _, text in collect_sorted_rows(clean_df)] == clean_texts


def test_shared_preamble_or_template_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(0)
    original_matches = decontamination._matches
    match_counts = []
    preamble = "read the following question with care and then choose the one best answer to it:"
    items = [f"{preamble} {prose(rng, num_words)}" for num_words in [2, *[20] * 299]]
    items += [
        QUESTION_TEMPLATE.format("Ann", "Bob", 1000 + n, 2000 + n, "km")
        for n in range(300)
    ]
    items.append(items[1].rpartition(" ")[0])
    texts = [items[0], items[1], items[2].removeprefix(preamble), items[555]]
    texts += [
        QUESTION_TEMPLATE.format("Cy", "Di", n, n + 1, "m") for n in range(4, 300)
    ]
    texts += [f"{preamble} {prose(rng, 30)}" for _ in range(300)]

    def count_matches(*args):
        match_counts.append(original_matches(*args).count())
        return original_matches(*args)

    monkeypatch.setattr(decontamination, "_matches", count_matches)
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, *enumerate(items))
    )
    expected_verbatim_pairs = [(0, 0), (1, 1), (1, 600), (2, 2), (3, 555)]
    assert (
        collect_sorted_rows(leaks_df.filter("NOT reparameterised"), "doc_id", "item_id")
        == expected_verbatim_pairs
    )
    reparameterised_pairs = collect_sorted_rows(
        leaks_df.filter("reparameterised"), "doc_id", "item_id"
    )
    assert reparameterised_pairs == [(doc_id, 300) for doc_id in range(3, 300)]
    assert match_counts[0] < 100 * 300


# Slots are names (A, B), numbers (x, y), a unit (u) and amounts of money (m, n).
TEMPLATES = [
    "<A> swims <x> <u> in <y> minutes",
    "A train travels <x> <u> at full speed and then <y> <u> at half speed. How far does it get?",
    "<A> pays <m> for a pen and <B> pays <n> for a book. How much more does <B> pay than <A>?",
    "A tank holds <x> <u> of water. <A> lets out <y> <u>. What part of the <x> <u> is left?",
    "<A> is <x> years older than <B>, who is <y>. How old will <A> be when <B> is twice that?",
    "The rent rose from <m> to <n> within <x> <u>. By what share did it rise?",
    "If <A> and <B> share <x> marbles and <A> takes <y>, how many are left for <B> to take?",
]
NAMES = "Ann Bob Carla Dev Eve Farid Gus Hana".split()
UNITS = "km mile hour litre gram week".split()


def fill_template(rng, template, slip=False):
    """Fill the slots with random values. With ``slip``, the last slot repeat gets a conflicting one."""
    use_multiword = not slip and rng.random() < 0.4
    names = [
        name + " Lee" * (use_multiword and rng.random() < 0.5)
        for name in rng.sample(NAMES, 3)
    ]
    numbers = rng.sample(
        [1, 2, 7, 12.5, "nine", 140, *["twenty-five"] * use_multiword], 5
    )
    units = rng.sample(UNITS, 2)
    format_price = rng.choice(["${}", "{} dollars", "€{}"]).format
    prices = map(format_price, rng.sample(range(200, 9999), 2))
    slot_values = dict(
        zip("ABxymnu", [*names[:2], *numbers[:2], *prices, units[0]], strict=True)
    )
    parts = re.split("<(.)>", template)
    slots = parts[1::2]
    parts[1::2] = [
        f"{slot_values[slot]}{'s' * (slot == 'u' and rng.random() < 0.6)}"
        for slot in slots
    ]
    repeat_indices = [
        index for index, slot in enumerate(slots) if slot in slots[:index]
    ]
    if slip and repeat_indices:
        conflicting_values = {
            "A": names[2],
            "B": names[2],
            "x": str(numbers[2]),
            "u": units[1],
        }
        parts[2 * repeat_indices[-1] + 1] = conflicting_values[
            slots[repeat_indices[-1]]
        ]
    return "".join(parts)


def matches_template(text, template):
    """Return whether the text matches the template's regex with one consistent value per slot."""
    number_pattern = r"[\d.]+|nine|twenty-five"
    name_pattern = r"[a-z]+(?: lee)?"
    slot_patterns = dict(
        A=name_pattern,
        B=name_pattern,
        x=number_pattern,
        y=number_pattern,
        u="|".join(UNITS),
    )
    parts = re.split("<(.)>", template)
    slots, parts = parts[1::2], [re.escape(part.lower()) for part in parts]
    parts[1::2] = [
        "({})s?".format(slot_patterns.get(slot, r"[$€]\d+|\d+ dollar"))
        for slot in slots
    ]
    match = re.search(rf"\b{''.join(parts)}", text.lower())
    return bool(match) and len(set(zip(slots, match.groups(), strict=True))) == len(
        set(slots)
    )


def test_detection_of_generated_variants_agrees_with_reference_matcher(spark):
    rng = random.Random(0)
    items_df = benchmark(
        spark,
        *[
            (item_id, fill_template(rng, template))
            for item_id, template in enumerate(TEMPLATES)
        ],
    )
    questions = [
        fill_template(rng, template, slip=n % 4 == 0)
        for template in TEMPLATES
        for n in range(120)
    ]
    questions = [text.lower() if rng.random() < 0.2 else text for text in questions]
    texts = [f"{prose(rng, 20)}: {question} {prose(rng, 20)}" for question in questions]
    pairs = [
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in range(len(TEMPLATES))
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if matches_template(texts[doc_id], TEMPLATES[item_id])
    }

    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df)
    # A conflicting slot can still leave a long span of the item intact, which is a partial copy.
    actual = set(
        collect_sorted_rows(
            leaks_df.filter("reparameterised OR coverage = 1"), "doc_id", "item_id"
        )
    )
    assert actual <= expected and 600 < len(expected) < 750
    assert len(actual) >= 0.95 * len(expected)


def test_dense_windows_extend_anchored_alignment_when_slots_are_consistent(spark):
    format_speed = "{} runs {} in {} minutes. What is {} average speed?".format
    format_race = "{}, {}, {} ran {} km, {} km. Who was the fastest?".format
    format_mean = (
        "{} are the scores of a class, so what is the mean of them all?".format
    )
    items = [
        format_speed("Ann", "5 km", 20, "her"),
        format_race("Ann", "Bob", "Cy", 1, 2),
    ]
    items.append(format_mean("1, 1, 2, 3, 4, 5, 6, 7, 8, 9"))
    texts = {
        "restated": format_speed("Bob", "3 miles", 40, "his"),
        "longer values": "Quiz 1: "
        + format_speed("Mary Lee", "twenty-five miles", 40, "her"),
        "name like an opener": format_speed("Will", "3 miles", 40, "his"),
        "no anchor": "Bob runs 3 miles in 40 minutes. Nobody is impressed by that.",
        "three runners": format_race("Di", "Ed", "Flo", 7, 8),
        "two runners": format_race("Di", "Ed", "Di", 7, 8),
        "other scores": format_mean("11, 11, 12, 13, 14, 15, 16, 17, 18, 19"),
        "drifting score": format_mean("10, 11, 12, 13, 14, 15, 16, 17, 18, 19"),
        "scores elsewhere": "11, 11, 12, 13, 14, 15, 16, 17, 18, 19 and "
        + format_mean("these"),
    }
    case_names = list(texts)
    docs_df = documents(spark, enumerate(texts.values()))
    leaks = collect_leak_locations(
        find_leaks(docs_df, benchmark(spark, *enumerate(items)))
    )
    assert [(case_names[doc_id], *rest) for doc_id, *rest in leaks] == [
        ("restated", 0, 1.0, True, 0, 11),
        ("longer values", 0, 1.0, True, 2, 15),
        ("name like an opener", 0, 1.0, True, 0, 11),
        ("three runners", 1, 1.0, True, 0, 11),
        ("other scores", 2, 1.0, True, 0, 23),
        ("drifting score", 2, 19 / 24, True, 5, 23),
        ("scores elsewhere", 2, 14 / 24, False, 12, 25),
    ]


def test_item_with_only_dense_windows_requires_full_match_and_literal_words(spark):
    format_weights = "{} has {} kg, {} has {} kg, {} has {} kg, {} has {} kg".format
    number_sequence = ", ".join(map(str, range(20)))
    items_df = benchmark(
        spark,
        (None, format_weights("Ann", 1, "Bob", 2, "Cy", 3, "Di", 4)),
        (1, number_sequence),
    )
    variant = format_weights("Ed", 5, "Flo", 6, "Gus", 7, "Hal", 8)
    other_sequence = ", ".join(map(str, [*range(10), *range(50, 60)]))
    clean_texts = [
        variant.removesuffix("8 kg"),
        variant.replace("Hal", "Ed"),
        other_sequence,
    ]
    clean_df = drop_contaminated(
        documents(spark, [(None, variant), *enumerate(clean_texts)]), items_df
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "filter_words", [1 << 23, 2], ids=["sparse filter", "full filter"]
)
def test_partial_copies_match_brute_force_search(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr("quayside.llm.decontamination._MOST_FILTER_WORDS", filter_words)
    rng = random.Random(0)
    items = [prose(rng, rng.randint(9, 50)).replace(".", "").split() for _ in range(15)]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        excerpt = " ".join(item[rng.randrange(3) : rng.randint(7, 60)])
        texts.append(
            f"{prose(rng, 30)} {apply_random_edits(rng, excerpt, rng.randrange(3))} {prose(rng, 9)}"
        )

    expected = []
    for doc_id, text in enumerate(texts):
        padded_text = f" {text.replace('.', '')} "
        for item_id, item in enumerate(items):
            starts = [
                n
                for n in range(len(item) - 7)
                if f" {' '.join(item[n : n + 8])} " in padded_text
            ]
            num_covered = len(
                {start + offset for start in starts for offset in range(8)}
            )
            if num_covered >= min(13, len(item)):
                expected.append((doc_id, item_id, num_covered / len(item)))

    docs = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, docs, benchmark=list(enumerate(map(" ".join, items)))
    )
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, data_dir), "doc_id", "item_id", "coverage"
        )
        == expected
    )
    assert 30 < len(expected) < 130


def test_lowercase_items_match_capitalised_documents(spark):
    river_question = "name the river that runs through the old town and say into which sea it finally flows"
    items = [
        "who wrote the long poem",
        river_question,
        "convert 5 km into the nearest whole number of feet",
    ]
    texts = [
        "Who wrote the long poem?",
        "Quiz: who wrote the Long Poem?",
        "Name the river that runs through the Old Town and say into which Sea it finally flows.",
        "Convert 12 miles into the nearest whole number of feet.",
        "Who wrote the Short Poem?",
    ]
    docs_df = documents(spark, enumerate(texts))
    items = benchmark(spark, *enumerate(items))
    assert collect_leak_locations(find_leaks(docs_df, items)) == [
        (0, 0, 1.0, False, 0, 4),
        (1, 0, 1.0, False, 1, 5),
        (2, 1, 1.0, False, 0, 16),
        (3, 2, 1.0, True, 0, 9),
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, items), "doc_id") == [(4,)]


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    fragment_length = len(ORIGINAL_QUESTION) // 3
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (20, f"{LONG_TEXT} {ORIGINAL_QUESTION}"),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (21, ORIGINAL_QUESTION[:fragment_length]),
        (22, ORIGINAL_QUESTION[fragment_length : 2 * fragment_length]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows).coalesce(1)
    )
    items_df = benchmark(
        spark, (None, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION), (1, None), (2, "")
    )
    items_df = with_conflicting_columns(items_df)

    leaks = collect_sorted_rows(find_leaks(docs_df, items_df), "doc_id", "item_id")
    assert leaks == [(9, None), (20, None), (None, None)]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, (1, ORIGINAL_QUESTION))
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark)
        ).count()
        == 1
    )

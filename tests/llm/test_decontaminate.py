"""Benchmark leaks, with questions made up for the tests."""

import random
import re
import string
from collections import defaultdict

from aerowx.llm.decontaminate import MIN_SHARE, NUMBER_WORDS, UNITS, WINDOW_WORDS, find_leaks
from tests.llm.cases import ODD, prose

QUESTIONS = [
    (1, "Maria buys 12 apples and gives 5 apples to Peter. How many apples does Maria have left after 3 days?"),
    (2, "A train travels 120 km in 2 hours and then stops for lunch. What is the average speed of the train?"),
    (3, "Short one here."),
    (4, None),
    (5, ""),
]


def leaks(spark, texts, questions=QUESTIONS):
    found = find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(questions, "item_id long, text string")
    )
    assert found.columns == ["doc_id", "item_id", "shared", "changed"]
    return {(r.doc_id, r.item_id): (round(r.shared, 2), r.changed) for r in found.collect()}


def test_copies_and_changed_parameters(spark):
    around = prose(1, 200)
    texts = [
        (10, f"{around} {QUESTIONS[0][1]} {around}"),
        (11, f"{around} Anna buys 30 apples and gives 7 apples to Oleg. How many apples does Anna have left after 4 days? {around}"),
        (12, QUESTIONS[1][1].replace("120", "90").replace("km", "miles")),
        (13, "well, short one here"),
        (14, QUESTIONS[0][1]),
        (14, QUESTIONS[0][1]),
    ]
    found = leaks(spark, texts)
    assert found[10, 1] == (1.0, False)
    assert found[11, 1] == (1.0, True)
    assert found[12, 2] == (1.0, True)
    assert found[14, 1] == (1.0, False)
    assert set(found) == {(10, 1), (11, 1), (12, 2), (14, 1)}


def test_numbers_written_out(spark):
    item = "A farmer has three barns with nine cows in each of them and sells four cows. How many cows are left?"
    texts = [(1, item.replace("three", "seven").replace("nine", "twenty-two").replace("four", "eleven")), (2, item.replace("three", "3"))]
    texts.append((3, f"{prose(3, 90)} three barns {prose(4, 90)} nine cows and four more"))
    assert leaks(spark, texts, [(1, item)]) == {(1, 1): (1.0, True), (2, 1): (1.0, True)}


def test_slots_must_be_filled_consistently(spark):
    # Maria becomes two different people, so this is another text.
    other = "Anna buys 12 apples and gives 5 apples to Oleg. How many apples does Vera have left after 3 days?"
    assert leaks(spark, [(1, other)]) == {}


def test_items_of_mostly_names_and_numbers(spark):
    items = [(1, "What is 15% of 200?"), (2, "Convert 5 km to miles."), (3, "Who wrote Hamlet?")]
    texts = [(n, f"{prose(n, 60)} {text} {prose(n + 9, 60)}") for n, text in items]
    texts += [(4, "What is 20% of 300?"), (5, "Who wrote Faust?")]
    assert leaks(spark, texts, items) == {(n, n): (1.0, False) for n, _ in items}


def test_one_inconsistent_slot_costs_only_its_windows(spark):
    item = (
        "Maria and Maria went to the market to buy some fresh bread for the whole family "
        "and then walked slowly back home along the old river"
    )
    found = leaks(spark, [(1, item.replace("and Maria", "and Mary")), (2, item)], [(1, item)])
    assert found == {(1, 1): (0.84, False), (2, 1): (1.0, False)}


def test_repeated_benchmark_rows(spark):
    texts = [(1, QUESTIONS[0][1]), (2, QUESTIONS[1][1])]
    assert leaks(spark, texts, [QUESTIONS[0]] * 3) == {(1, 1): (1.0, False)}
    assert leaks(spark, texts, [(1, q) for _, q in QUESTIONS[:2]]) == {(1, 1): (1.0, False), (2, 1): (1.0, False)}


def test_odd_texts_and_empty_tables(spark):
    texts = [(n, t) for n, t in enumerate([*ODD, prose(3, 500), prose(4, 9000)])] + [(None, None)]
    assert leaks(spark, texts) == {}
    assert leaks(spark, [], QUESTIONS) == {}
    assert leaks(spark, texts, []) == {}


def by_every_place(texts, items):
    """Lay every item along every place of every text."""

    def parse(text):
        for word in re.findall(r"[^\x20\x09-\x0D]+", text):
            if word := word.strip(string.punctuation):
                low = word.lower()
                number = low in NUMBER_WORDS or re.search("[0-9]", word)
                yield low, "NUMBER" if number else "UNIT" if low in UNITS else "NAME" if word[0].isupper() else None

    def windows(words, size):
        for i in range(len(words) - size + 1):
            part = words[i : i + size]
            literal = 2 * sum(kind is None for _, kind in part) < size
            yield literal, [w if literal else kind or w for w, kind in part], [w for w, kind in part if kind]

    found = {}
    parsed = [(key, list(parse(text))) for key, text in texts]
    for item, question in items:
        words = list(parse(question))
        size = min(WINDOW_WORDS, len(words))
        wanted = list(windows(words, size))
        for key, own in parsed:
            runs = defaultdict(list)
            for j, (literal, name, slots) in enumerate(windows(own, size)):
                for i, (also, other, values) in enumerate(wanted):
                    if (literal, name) == (also, other):
                        runs[j - i].append((i, values, slots))
            verbatim = {i for run in runs.values() for i, values, slots in run if values == slots}
            places = set(verbatim)
            for run in runs.values():
                varied = [(i, set(zip(values, slots, strict=True))) for i, values, slots in run if values != slots]
                filled = {pair for _, pairs in varied for pair in pairs}
                if len(filled) == len({value for value, _ in filled}):
                    places |= {i for i, _ in varied}
            templates = [i for i, (literal, _, _) in enumerate(wanted) if not literal]
            shared = max(len(places) / len(wanted), len(places & set(templates)) / max(1, len(templates)))
            if shared >= MIN_SHARE:
                found[key, item] = (round(shared, 2), places > verbatim)
    return found


def test_equals_a_search_of_every_place(spark):
    rng = random.Random(6)
    slots = {"NAME": ["Maria", "Oleg", "Vera", "Chen"], "NUMBER": ["12", "3.5", "seven", "90"], "UNIT": ["km", "hours", "days"]}
    kinds = {value: kind for kind, values in slots.items() for value in values}
    items = []
    for n in range(12):
        words = prose(n, rng.randrange(5, 30)).split()
        for at in rng.sample(range(len(words)), len(words) * (n % 4) // 5):
            words[at] = rng.choice(list(kinds))
        items.append((n, " ".join(words)))
    texts = []
    for n in range(160):
        words = items[n % 12][1].split()
        swap = {value: rng.choice(slots[kind]) for value, kind in kinds.items()}
        if n % 3:
            words = [swap.get(w, w) for w in words]
        for _ in range(n % 5):
            words[rng.randrange(len(words))] = rng.choice(["other", "Anna", "4"])
        texts.append((n, f"{prose(100 + n, 30)} {' '.join(words)} {prose(300 + n, 30)}"))
    expected = by_every_place(texts, items)
    assert 40 < len(expected) < 160 and len({changed for _, changed in expected.values()}) == 2
    assert leaks(spark, texts, items) == expected

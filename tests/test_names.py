"""Name matching against a comparison of all pairs."""

import random
import unicodedata

from pitwall.operators.names import match_names, own_parts, parts_of_longer, plain_name


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(pick, name, edits):
    for _ in range(edits):
        at = pick.randrange(len(name) + 1)
        name = name[:at] + pick.choice(["", "a", "b", " ", "é"]) + name[at + pick.choice([0, 1]):]
    return name


def test_close_names_share_a_part():
    pick = random.Random(3)
    for _ in range(4000):
        a = "".join(pick.choice("ab") for _ in range(pick.randint(1, 32)))
        b = edited(pick, a, pick.randint(0, 8))
        a, b = sorted((a, b), key=len)
        if a and edit_distance(a, b) * 5 <= len(b):
            assert set(own_parts(b)) & set(parts_of_longer(a, True)), (a, b)
            assert len(a) == len(b) or set(own_parts(b)) & set(parts_of_longer(a, False)), (a, b)


def test_matches_equal_comparing_all_pairs(spark):
    # Made-up names with accents, spaces, repeats, nulls and the odd very short one.
    pick = random.Random(4)
    words = ["Ana", "José", "MÜLLER", "van  der Berg", "Li", "Schumann", "O", "García", "Ng"]
    known = [(pick.choice(["driver", "team"]), i, " ".join(pick.choices(words, k=pick.randint(1, 3)))) for i in range(120)]
    entries = [(kind, i, edited(pick, name, pick.randint(0, 3))) for kind, i, name in known]
    odd = [("driver", 500, None), ("driver", 501, ""), ("driver", 502, " ́ "), ("driver", None, "Li"), (None, 503, "Li")]
    got = [tuple(r) for r in match_names(*(spark.createDataFrame(t + odd, "kind string, id int, name string") for t in (entries, known))).collect()]
    expected = []
    for kind, i, a in entries + odd:
        for other, j, b in known + odd:
            a2, b2 = plain_name(a or ""), plain_name(b or "")
            if kind and kind == other and a2 and b2 and edit_distance(a2, b2) * 5 <= max(len(a2), len(b2)):
                expected.append((kind, i, j, edit_distance(a2, b2)))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_plain_names_ignore_case_accents_and_space():
    assert plain_name("  JOSÉ  Müller\t") == plain_name(unicodedata.normalize("NFD", "josé müller")) == "jose muller"

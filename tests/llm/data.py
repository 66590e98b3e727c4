"""Small collections made up for the tests: invented words, copies, edits, and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, component_id string, line long, first string"


def words(rng, n):
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def texts(seed=1, n=60):
    """Texts with whole copies, edited copies and shared passages; every fifth has several lines."""
    rng = random.Random(seed)
    out, shared = [], words(rng, 60)
    for i in range(n):
        kind = i % 10
        if kind == 7:
            out.append(out[-3])
        elif kind == 8:
            w = out[-4].split(" ")
            w[rng.randrange(len(w))] = "edited"
            out.append(" ".join(w))
        elif kind == 9:
            out.append(f"{words(rng, 30)} {shared} {words(rng, 20)}")
        else:
            out.append("\n".join(words(rng, rng.randint(12, 60)) for _ in range(5 if i % 5 == 0 else 1)))
    return out


ODD = [None, "", " \n\t ", "one", "one two", "É à la ÉCOLE. «Oui», dit-il!", "x" * 3000, "la la la la la la la la la la la la", "the same", "the same"]


def rows(collection, start=0):
    """Document rows with extra columns whose names the operators use themselves."""
    return [(start + i, t, "en", f"s{i % 4}" if i % 7 else None, 0, 1, "c", 2, "f") for i, t in enumerate(collection)]


def odd_rows():
    """Odd texts, a whole row that repeats, and rows without an id."""
    made = rows(texts(2, 12) + ODD)
    return [*made, made[3], (None, "no id here", None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]

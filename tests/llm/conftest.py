import random

import pytest

SYLLABLES = ["ba", "ko", "ri", "tel", "mun", "sha", "lo", "ven", "é", "Du"]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, shared passages, missing and empty texts, repeated rows and clashing columns."""
    draw = random.Random(3)

    def word():
        return "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4)))

    def lines(n):
        return "\n".join(" ".join(word() for _ in range(draw.randint(3, 14))) for _ in range(n))

    passage = lines(14)
    rows = [(i, lines(draw.randint(1, 16)), f"host{i % 4}") for i in range(60)]
    rows += [(60 + i, f"{lines(4)}\n{passage}\n{lines(4)}", "host0") for i in range(8)]
    rows += [(70 + i, rows[i][1], "host1") for i in range(6)]
    near = lines(40)
    rows += [(80 + i, near.replace("ba", "bo", i), "host2") for i in range(5)]
    rows += [(90, None, "host0"), (91, "", None), (92, " \n\t ", "host0"), (None, rows[3][1], "host9")]
    rows += [(93, "only three Words", "host3"), (94, "same " * 400, "host3"), (95, "<a> # $ | \n" * 30, "host3")]
    rows += [rows[5], rows[5], (96, "tail " + "x" * 3000 + "\n" + "x" * 3000, "host3")]
    table = [(i, t, s, "kept", 7, "k") for i, t, s in rows]
    return spark.createDataFrame(table, "doc_id long, text string, source string, quality string, row int, key string")

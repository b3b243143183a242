import random
import re

from tidemark.llm import line_dedup
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.shingles import word_counts


def shingle_set(line):
    found = re.findall(r"[^ \t-\r]+", line.lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(docs):
    """Texts after comparing every line with all earlier ones; dropped documents are left out."""
    seen, out = [], {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        if text is None:
            out[doc_id] = None
            continue
        kept, cut = [], 0
        for line in text.split("\n"):
            own = shingle_set(line)
            if own and any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                cut += 1
            else:
                kept.append(line)
            if own:
                seen.append(own)
        if not cut or any(shingle_set(line) for line in kept):
            out[doc_id] = "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 60))) for _ in range(60)]

    def variant(line):
        words = line.split(" ")
        for _ in range(pick.choice([0, 0, 1, 1, 2, 4])):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        return " ".join(words)

    docs = [(i, "\n".join(variant(pick.choice(base)) for _ in range(pick.randint(1, 8)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "\n \n"), (203, docs[3][1]), (204, docs[5][1].upper() + "\n\nnew words only here"), (205, "long line " * 30_000), (206, "x\n" * 500)]
    table = spark.createDataFrame([(i, t, "k", 7) for i, t in docs], "doc_id long, text string, key string, line int")
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table).collect()}
    assert found == brute_force(docs)


def test_odd_tables(spark):
    schema = "doc_id long, text string, n_chars long"
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    same = [(1, "the same text in two equal rows", 31)] * 2
    found = remove_repeated_lines(spark.createDataFrame([*same, (None, "another one without any id", 26), (3, "the same text in two equal rows\nmore", 36)], schema)).collect()
    assert sorted((str(r["doc_id"]), r["text"], r["n_chars"]) for r in found) == [("1", same[0][1], 31)] * 2 + [("3", "more", 4), ("None", "another one without any id", 26)]


def test_whole_sets_are_found_without_moving_texts(spark):
    docs = [(i << 10, f"first line of text number {i}\n\nand another one {i}") for i in range(50)]
    table = spark.createDataFrame([*docs, docs[7]], "doc long, text string")
    sets = line_dedup._full_sets(table, spark.createDataFrame([(7 << 10, 2), (9 << 10, 0)], "doc long, line int"), word_counts(table))
    assert "Join" not in sets._jdf.queryExecution().executedPlan().toString()
    found = [r["key"] for r in sets.collect()]
    assert len(found) == len(set(found)) == 2

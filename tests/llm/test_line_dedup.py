"""Tests for line deduplication against hand-written cases and a brute-force pairwise comparison."""

import random
from itertools import combinations

from calima.llm.line_dedup import dedup_lines
from calima.llm.line_pairs import find_remaining_candidate_pairs
from calima.llm.line_similarity import LineSimilarity
from calima.runtime import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import make_documents, make_edge_case_documents, random_text
from tests.llm.graphs import find_component_roots


def shingles(line):
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def apply_random_edits(line, rng, num_edits):
    chars = list(line)
    for _ in range(num_edits):
        chars[rng.randrange(len(chars))] = rng.choice("XYZ")
    return "".join(chars)


def test_keeps_first_line_of_each_duplicate_group(spark):
    line = random_text(1, 40)
    other_line = random_text(2, 40)
    repetitive_text = "ha " * 9 + "\n" + "ha " * 900
    texts = [
        f"{line}\n\nok\n{line}\n",
        f"{line}!\n\n{other_line}\nok\nOK",
        f"{other_line}\n{line}",
        repetitive_text,
    ]
    assert collect_sorted_rows(
        dedup_lines(make_documents(spark, texts)), "doc_id", "text", "removed_lines"
    ) == [
        (0, f"{line}\n\nok\n", 1),
        (1, f"\n{other_line}\nOK", 2),
        (2, "", 2),
        (3, "ha " * 9, 1),
    ]


def test_near_duplicate_clusters_and_chains_match_brute_force(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("calima.llm.line_pairs._TILE_LINES", 8)
    monkeypatch.setattr("calima.llm.line_pairs._LOOKUP_COST", 0.1)
    rng = random.Random(5)
    lines = [
        apply_random_edits(random_text(n % 6, 10 + n % 6 * 15), rng, rng.randrange(7))
        for n in range(400)
    ]
    lines += [
        apply_random_edits(random_text("long", 1500), rng, rng.randrange(200))
        for _ in range(12)
    ]
    lines.append(random_text("chain", 40))
    for _ in range(27):
        lines.append(apply_random_edits(lines[-1], rng, 2))
    rng.shuffle(lines)
    roots = find_component_roots(
        list(map(shingles, lines)), lambda a, b: jaccard(a, b) >= 0.8
    )
    docs = make_documents(
        spark,
        ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)],
    )
    deduped_lines = [
        line
        for _, text in collect_sorted_rows(dedup_lines(docs), "doc_id", "text")
        for line in text.splitlines()
    ]
    assert deduped_lines == [lines[root] for root in sorted(set(roots))]


def test_templated_lines_yield_all_similar_pairs_with_few_false_positives(spark):
    rng = random.Random(7)
    template = random_text("template", 14)
    templated_lines = [f"{template} {rng.getrandbits(64):016x}" for _ in range(1000)]
    lines = [
        *templated_lines,
        *(line[:-3] + "xyz" for line in templated_lines[:30]),
        *(line[:-12] for line in templated_lines[-5:]),
    ]
    shingle_sets = list(map(shingles, lines))
    similar_pairs = {
        (b, a)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    }
    rows = [
        (0, key, key, len(shingle_set), lines[key])
        for key, shingle_set in enumerate(shingle_sets)
    ]
    lines_df = create_local_df(
        spark, rows, "pivot bigint, key bigint, root bigint, shingles int, line string"
    )
    candidate_pairs = set(
        collect_sorted_rows(
            find_remaining_candidate_pairs(
                lines_df.drop("line"), lines_df.select("key", "line"), LineSimilarity()
            )
        )
    )
    assert {(1000, 0), (1034, 1)} <= similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 2 * len(similar_pairs)


def test_lsh_recall_is_high_just_above_similarity_threshold(spark):
    rng = random.Random(6)
    originals = [random_text(n, 3 + n % 40) for n in range(4000)]
    pairs = [
        (line, apply_random_edits(line, rng, len(line) // 80) + "?" * rng.randrange(6))
        for line in originals
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85]
    lines_df = create_local_df(
        spark,
        enumerate(line for pair in pairs for line in pair),
        "key bigint, line string",
    )
    bands = [
        set(band_hashes)
        for _, _, *band_hashes in collect_sorted_rows(
            LineSimilarity().sketches(lines_df)
        )
    ]
    assert len(pairs) > 1000
    assert (
        sum(map(bool, map(set.intersection, bands[::2], bands[1::2]))) / len(pairs)
        > 0.99
    )


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(dedup_lines(docs)) == [
        (*row, 0) for row in collect_sorted_rows(docs)
    ]
    assert dedup_lines(make_documents(spark, [])).isEmpty()

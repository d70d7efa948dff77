"""Test the quality reports without reference SQL: sampling and duplicate account detection."""

import itertools
import random
import re
import unicodedata
from collections import Counter, defaultdict

from ordermill.quality import queries
from ordermill.quality.accounts import find_duplicate_groups, find_probable_duplicates
from ordermill.quality.rejects import stratified_sample
from ordermill.sources.inputs import read_input
from ordermill.sources.tables import CUSTOMERS, QUARANTINE
from tests import by_hand, shop
from tests.comparing import assert_same_rows, select
from tests.shop import DAY, NEXT_DAY


def test_samples_each_stratum_without_replacement(spark, rough_dir):
    reject_counts = Counter(
        select(
            rough_dir,
            "SELECT data, motivo_rejeicao, * EXCLUDE (data, motivo_rejeicao) FROM quarantine",
        )
    )
    stratum_sizes = Counter(reject[:2] for reject in reject_counts.elements())
    sampled_rows = queries.quarantine_review_sample(spark, rough_dir, size=5).collect()
    assert_same_rows(
        [row[:4] for row in sampled_rows],
        [
            (*stratum, n + 1, total)
            for stratum, total in stratum_sizes.items()
            for n in range(min(5, total))
        ],
    )
    assert Counter(row[:2] + row[4:] for row in sampled_rows) <= reject_counts


def test_sampling_is_uniform_with_duplicates_and_deterministic_per_seed(spark):
    duplicates = [(None, None, None, 0, None, "quantidade <= 0")] * 30
    unique = [(f"P{n}", None, None, 0, None, "quantidade <= 0") for n in range(10)]
    df = shop.batches(
        spark, QUARANTINE, {f"batch {n}": duplicates + unique for n in range(500)}
    )
    sampled_rows = stratified_sample(df, size=4, seed=1).collect()
    id_counts = Counter(row.pedido_id for row in sampled_rows)
    assert abs(id_counts.pop(None) - 1500) < 80
    assert len(id_counts) == 10 and all(
        abs(count - 50) < 28 for count in id_counts.values()
    )

    assert_same_rows(stratified_sample(df.repartition(7), size=4, seed=1), sampled_rows)
    assert set(stratified_sample(df, size=4, seed=2).collect()) != set(sampled_rows)


def test_duplicate_groups_link_accounts_across_state_and_name_changes(spark):
    # All names are made up for the test.
    snapshots = {
        DAY: [
            ("A", "Zé Brim", "SP"),
            ("B", "ZÉ\tBRIM ", "SP"),
            ("D", "Ze Brim", "SP"),
            ("E", "Zé", "SP"),
        ],
        NEXT_DAY: [
            ("B", "Zé Lona", "RJ"),
            ("C", "zé lona", "RJ"),
            ("F", "Zé", "SP"),
            ("G", "Zé Brim", None),
        ],
    }
    groups_df = find_duplicate_groups(shop.batches(spark, CUSTOMERS, snapshots))
    assert_same_rows(
        groups_df, [(c, "A", 3) for c in "ABC"] + [(c, c, 1) for c in "DEFG"]
    )


def test_duplicate_groups_match_pairwise_reference(spark, rough_dir, as_if_large):
    rows = select(
        rough_dir,
        "SELECT cliente_id, nome_cliente, uf FROM clientes_raw WHERE cliente_id NOTNULL",
    )
    ids_by_match_key = defaultdict(set)
    for customer_id, name, state in rows:
        words = tuple(re.findall(r"[^ \t\n\r]+", (name or "").lower()))
        if len(words) > 1 and state is not None:
            ids_by_match_key[words, state].add(customer_id)
    edges = [
        pair
        for ids in ids_by_match_key.values()
        for pair in itertools.combinations(ids, 2)
    ]
    expected = by_hand.reference_components({row[0] for row in rows}, edges)
    assert_same_rows(queries.duplicate_customer_groups(spark, rough_dir), expected)


def test_fuzzy_matches_include_match_evidence(spark):
    # All names are made up for the test.
    customers = [
        ("A", "Jovão Ruçeira", "SP"),
        ("B", "JOVAO, Ruc\u0327eira", " sp"),
        ("C", "Jovão Ruçiera", "RJ"),
        ("D", "Jovão Ruçanhal", "SP"),
        ("E", "NA", "SP"),
        ("F", "NA", "SP"),
        ("G", None, None),
        (None, "Jovão Ruçeira", "SP"),
    ]
    matches_df = find_probable_duplicates(
        shop.batches(spark, CUSTOMERS, {DAY: customers})
    )
    assert_same_rows(
        matches_df.drop("nome_cliente", "uf", "probabilidade"),
        [
            ("A", "B", "mesmo_nome", True, "A", 3),
            ("B", "A", "mesmo_nome", True, "A", 3),
            ("C", "A", "um_erro", False, "A", 3),
        ],
    )


def test_fuzzy_matching_precision_and_recall_with_common_names(spark):
    # All names are made up for the test: a few common words, and many rare ones.
    rng = random.Random(8)
    states = [f"U{letter}" for letter in "ABCDEFGHIJ"]
    words = ["".join(rng.choices("abcdefghilmnoprstuv", k=7)) for _ in range(2000)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    names = [" ".join(rng.choices(words, weights, k=3)) for _ in range(3000)]
    people = [
        (name, rng.choice(states)) for name in names + [f"{words[0]} {words[1]}"] * 100
    ]
    customers = [(f"C{n}", name, state) for n, (name, state) in enumerate(people)]
    for n, (name, state) in enumerate(people[:150]):
        name_variant = [name.upper(), name[:3] + name[4:], name.title()][n % 3]
        customers.append(
            (f"D{n}", name_variant, rng.choice(states) if n % 3 == 2 else state)
        )

    matches = find_probable_duplicates(
        shop.batches(spark, CUSTOMERS, {DAY: customers})
    ).collect()
    true_positives = sum(
        m.cliente_id[1:] == m.parecido_com[1:] and m.tamanho == 2 for m in matches
    )
    assert true_positives >= 0.95 * len(matches) and true_positives >= 0.85 * 2 * 150


def test_fuzzy_candidates_match_pairwise_reference(spark, rough_dir):
    def normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name.lower())
        return " ".join(
            re.findall(
                r"[^\W_]+",
                "".join(c for c in decomposed if not unicodedata.combining(c)),
            )
        )

    rows = select(
        rough_dir,
        "SELECT cliente_id, nome_cliente FROM clientes_raw WHERE cliente_id NOTNULL",
    )
    names = {
        (customer_id, normalize(name))
        for customer_id, name in rows
        if name and " " in normalize(name)
    }
    edges = [
        (id_a, id_b)
        for (id_a, name_a), (id_b, name_b) in itertools.combinations(names, 2)
        if name_a == name_b or by_hand.is_one_edit_apart(name_a, name_b)
    ]
    expected = [
        row
        for row in by_hand.reference_components({row[0] for row in rows}, edges)
        if row[2] > 1
    ]
    matches = find_probable_duplicates(
        read_input(spark, rough_dir, CUSTOMERS), least_probability=0
    )
    assert_same_rows(matches.select("cliente_id", "grupo", "tamanho"), expected)

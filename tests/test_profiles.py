from riskloom.jobs.profiles import (
    build_card_profiles,
    build_merchant_profiles,
    materialize_profiles,
)
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
)
from riskloom.sources.versioned import VersionedTable
from tests.builders import at, make_payment, make_outcome
from tests.compare import assert_same_rows, collect_rows


def make_card_version(
    day: float, risk_score: float | None, card_id: str = "card-a", **overrides
) -> dict:
    timestamps = {"event_timestamp": at(days=day), "created": at(days=day)}
    return {"card_id": card_id, "risk_score": risk_score, **timestamps, **overrides}


def test_incremental_loads_match_full_load_and_are_idempotent(spark, work):
    versions = [
        make_card_version(0, 0.25),
        make_card_version(10, 0.5),
        make_card_version(41, 1.0),
        make_card_version(9, 0.75, "card-b"),
    ]
    source_paths = work.add(
        CARD_STATS, [*versions, make_card_version(40, None, "card-c")]
    ), work.add(MERCHANT_STATS, [])
    for day in (9, 40):
        materialize_profiles(spark, *source_paths, work / "store", at(days=day))
    folders = VersionedTable(spark, work / "store/card_stats").current_folders()
    profiles = materialize_profiles(spark, *source_paths, work / "store", at(days=9))
    assert VersionedTable(spark, work / "store/card_stats").current_folders() == folders
    assert sorted(profiles.select("entity_id", "risk_score").collect()) == [
        ("card-a", 0.5),
        ("card-c", None),
    ]
    assert_same_rows(
        profiles, materialize_profiles(spark, *source_paths, work / "full", at(days=40))
    )


def test_incremental_load_rewrites_only_changed_buckets(spark, work):
    versions = [
        *(make_card_version(1, 0.25, f"card-{i}") for i in range(100)),
        make_card_version(2, 0.5, "card-7"),
    ]
    source_paths = work.add(CARD_STATS, versions), work.add(MERCHANT_STATS, [])
    for day in (1, 2):
        profiles = materialize_profiles(
            spark, *source_paths, work / "store", at(days=day), buckets=4
        )
    folders = (
        VersionedTable(spark, work / "store/card_stats").current_folders().values()
    )
    assert sorted(folder.partition("/")[0][-1] for folder in folders) == list("0001")
    assert dict(profiles.groupBy("risk_score").count().collect()) == {0.25: 99, 0.5: 1}


def test_rerun_overwrites_card_profiles_for_same_as_of_time(spark, work):
    countries = ["US", "US", "de", "DE", "JP"]
    archive_path = work.add(
        CARD_TRANSACTIONS,
        [make_payment(n, at(), country_code=code) for n, code in enumerate(countries)],
    )
    card_stats_path = work.add(
        CARD_STATS, [make_card_version(-400, 0.25), make_card_version(5, 0.5)]
    )
    for day in (1, 2):
        build_card_profiles(
            spark, archive_path, card_stats_path, work / "profiles", at(days=day)
        )
    work.add(CARD_TRANSACTIONS, [make_payment(9, at(), amount=70.0)])
    build_card_profiles(
        spark, archive_path, card_stats_path, work / "profiles", at(days=2)
    )
    stored = collect_rows(CARD_STATS.read(spark, work / "profiles"), "event_timestamp")
    assert [row["avg_spend_30d"] for row in stored] == [10, 20]
    assert {(row["risk_score"], row["typical_countries"]) for row in stored} == {
        (0.25, "US,DE,JP")
    }


def test_merchant_profiles_use_point_in_time_labels(spark, work):
    archive_path = work.add(
        CARD_TRANSACTIONS,
        [make_payment(1, at()), make_payment(2, at(hours=5), amount=30.0)],
    )
    outcomes = [
        make_outcome(1, 1, at(days=2)),
        make_outcome(2, 0, at(days=2, microseconds=1)),
        make_outcome(1, 0, at(days=3.5)),
    ]
    paths = archive_path, work.add(FRAUD_OUTCOMES, outcomes), work / "profiles"
    build_merchant_profiles(spark, *paths, at().date(), at(days=4).date())
    work.add(CARD_TRANSACTIONS, [make_payment(3, at())])
    build_merchant_profiles(spark, *paths, at(days=4).date(), at(days=31).date())
    stored = collect_rows(
        MERCHANT_STATS.read(spark, work / "profiles"), "event_timestamp"
    )
    assert [row["fraud_rate_30d"] for row in stored] == [None, 1, 0.5] + [0] * 27
    assert [row["transaction_count_30d"] for row in stored] == [2] * 3 + [3] * 27

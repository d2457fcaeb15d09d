"""One test per tricky cleaning, pairing and statistics rule, on tiny hand-made logs."""

import pytest
from pyspark.sql import functions as F

from duelstat.functions.payload import text_field
from duelstat.plans.model import GameModel
from tests.conftest import event, events_df

MAPS = [("m1", "Forest"), ("m2", "Lake")]


def model(spark, rows, maps=MAPS):
    return GameModel(spark, events_df(spark, rows),
                     spark.createDataFrame(maps, "map_id string, map_name string"), materialize=False)


def start(eid, ts, user="u1", opp="u2", map_id="m1"):
    payload = {"opponent_id": opp} if map_id is None else {"opponent_id": opp, "map_id": map_id}
    return event(eid, ts, "match_start", user, payload)


def finish(eid, ts, outcome=1, user="u1", opp="u2", map_id="m1"):
    payload = {"opponent_id": opp, "map_id": map_id}
    if outcome is not None:
        payload["outcome"] = outcome
    return event(eid, ts, "match_finish", user, payload)


def matches(spark, rows):
    return sorted((r.start_ts, r.finish_ts, r.outcome) for r in model(spark, rows).matches.collect())


def test_early_broken_copy_wins_and_dies(spark):
    rows = [event(1, 1, "session_ping", "u1", "null"),
            event(1, 2, "session_ping", "u1", {"state": "started", "device_os": "iOS"})]
    assert model(spark, rows).clean_events.count() == 0


def test_bad_envelope_copy_does_not_compete(spark):
    rows = [event(1, 1, "session_ping", None, {"state": "started", "device_os": "iOS"}),
            event(1, 2, "session_ping", "u1", {"state": "started", "device_os": "iOS"})]
    assert [r.ts for r in model(spark, rows).clean_events.collect()] == [2]


def test_null_ids_form_one_group(spark):
    ping = {"state": "started", "device_os": "iOS"}
    rows = [event(None, 5, "session_ping", "u1", ping), event(None, 3, "session_ping", "u2", ping)]
    assert [r.ts for r in model(spark, rows).clean_events.collect()] == [3]


def test_outcome_json_types(spark):
    rows = [finish(i, 100 * i, outcome=o, opp=f"o{i}") for i, o in
            enumerate([1, 1.0, True, "1", 2], start=1)]
    kept = sorted(r.id for r in model(spark, rows).clean_events.collect())
    assert kept == [1, 2, 3]


def test_registration_validation_does_not_normalise(spark):
    def reg(eid, user, name, country="SRB", os_="iOS"):
        return event(eid, 1, "registration", user,
                     {"username": name, "country": country, "device_os": os_})

    rows = [reg(1, "a", "  "), reg(2, "b", " a "), reg(3, "c", "x", country=""), reg(4, "d", "y", os_="ios"),
            reg(5, "e", "\tz")]
    users = {r.user_id: r.username for r in model(spark, rows).users.collect()}
    assert users == {"b": " a ", "c": "x", "e": "\tz"}


def test_self_match_and_missing_opponent_dropped(spark):
    rows = [start(1, 10, opp="u1"), event(2, 10, "match_start", "u1", {"map_id": "m1"})]
    assert model(spark, rows).clean_events.count() == 0


def test_mirror_must_be_valid_in_both_fields(spark):
    rows = [finish(1, 50, outcome=1, map_id=None), finish(2, 50, outcome=None, user="u2", opp="u1")]
    assert model(spark, rows).clean_events.count() == 0


def test_mirror_one_second_off_does_not_rescue(spark):
    rows = [start(1, 10, map_id="mX"), start(2, 11, user="u2", opp="u1")]
    assert sorted(r.id for r in model(spark, rows).clean_events.collect()) == [2]


def test_unknown_catalog_id_null_is_ignored(spark):
    rows = [start(1, 10, map_id="mX")]
    assert model(spark, rows, MAPS + [(None, "Ghost")]).clean_events.count() == 0


def test_bad_outcome_repaired_from_mirror(spark):
    rows = [start(1, 0), finish(2, 50, outcome=7), finish(3, 50, outcome=0, user="u2", opp="u1")]
    assert matches(spark, rows) == [(0, 50, 1.0)]


def test_contradictory_claims_first_finish_wins(spark):
    rows = [start(1, 10), finish(2, 50, outcome=1), finish(3, 50, outcome=1, user="u2", opp="u1")]
    assert matches(spark, rows) == [(10, 50, 1.0)]


def test_orphan_finish_blocks_later_match(spark):
    assert matches(spark, [finish(1, 10), start(2, 20), finish(3, 30)]) == []


def test_surplus_start_cancels_orphan(spark):
    assert matches(spark, [finish(1, 10), start(2, 20), start(3, 25), finish(4, 30)]) == [(20, 30, 1.0)]


def test_first_in_first_out_without_timeout(spark):
    assert matches(spark, [start(1, 10), start(2, 1000), finish(3, 1100)]) == [(10, 1100, 1.0)]


def test_zero_length_match(spark):
    assert matches(spark, [start(1, 10), finish(2, 10)]) == [(10, 10, 1.0)]


def test_session_gap_of_exactly_120_continues(spark):
    def ping(eid, ts, state="in_progress"):
        return event(eid, ts, "session_ping", "u1", {"state": state, "device_os": "iOS"})

    m = model(spark, [ping(1, 0), ping(2, 120), ping(3, 241)])
    assert sorted(r.duration for r in m.sessions_by_user.collect()) == [0, 120]
    m = model(spark, [ping(1, 0, "ended"), ping(2, 60, "started")])
    assert m.sessions_by_user.count() == 1


def test_session_attribution_is_inclusive(spark):
    def ping(eid, ts):
        return event(eid, ts, "session_ping", "u1", {"state": "started", "device_os": "iOS"})

    rows = [ping(1, 0), ping(2, 100)]
    for i, f in enumerate([0, 100, 101]):
        rows += [start(10 + i, f - 0, opp=f"o{i}"), finish(20 + i, f, opp=f"o{i}")]
    attributed = model(spark, rows).player_match_sessions.where("user_id = 'u1'").collect()
    assert sorted(r.finish_ts for r in attributed) == [0, 100]


def test_repeat_registration_multiplies_matches_per_session(spark):
    reg = {"username": "ana", "country": "SRB", "device_os": "iOS"}
    rows = [event(1, 0, "registration", "u1", reg), event(2, 5, "registration", "u1", reg),
            event(3, 100, "session_ping", "u1", {"state": "started", "device_os": "iOS"})]
    for i in range(3):
        rows += [start(10 + i, 200 + 10 * i, opp=f"o{i}"), finish(20 + i, 205 + 10 * i, opp=f"o{i}")]
    stats = model(spark, rows).user_stats_all.collect()
    assert len(stats) == 1 and stats[0].avg_matches_per_session == 6.0


def test_favourite_is_best_ratio_not_most_played(spark):
    rows = [event(1, 0, "registration", "u1", {"username": "a", "country": "X", "device_os": "iOS"}),
            start(2, 10, map_id="m2"), finish(3, 20, map_id="m2")]
    for i in range(10):
        rows += [start(100 + i, 1000 + 100 * i), finish(200 + i, 1050 + 100 * i, outcome=0 if i == 0 else 1)]
    stats = model(spark, rows).user_stats_all.first()
    assert (stats.fav_map, stats.fav_map_win_ratio) == ("Lake", 1.0)


def test_registered_player_without_pings(spark):
    rows = [event(1, 0, "registration", "u1", {"username": "a", "country": "X", "device_os": "iOS"}),
            start(2, 10), finish(3, 20)]
    stats = model(spark, rows).user_stats_all.first()
    assert stats.total_playtime is None and stats.avg_matches_per_session is None
    assert stats.total_win_ratio == 1.0


@pytest.mark.parametrize("payload", ['{"map_id": "m1", "opponent_id": {"x": 1}}', '[1, 2]', "{broken"])
def test_container_or_broken_payload_gives_null_fields(spark, payload):
    m = model(spark, [event(1, 1, "match_start", "u1", payload)])
    row = m.extracted.first()
    assert row.opponent_id is None


def test_absent_payload_field_is_not_looked_for_again(spark):
    """Most events lack most fields; parsing their text once more for each would cost more than the first parse."""
    parsed = spark.createDataFrame([(("SRB", None),)], "payload struct<country string, username string>")
    unreadable = F.raise_error(F.lit("the text was read again")).cast("string")
    found = parsed.select(*[text_field(F.col("payload"), name, unreadable).alias(name) for name in ("country", "username")])
    assert found.first().asDict() == {"country": "SRB", "username": None}

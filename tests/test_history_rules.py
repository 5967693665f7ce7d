"""Ordering rules of the analyzer and collector on small tables built here; every id,
name and payload below is made up for the tests."""

import datetime as dt

from matchguard.config import MODEL_GAME_MODES, STAT_FEATURES
from matchguard.operators import history, matches
from matchguard.plans.collector import first_n_in_order
from matchguard.schemas import MATCH_DOCS, MATCH_FILES, PLAYER_LOOKUPS
from matchguard.sources.payloads import parse_match_payloads
from .helpers import rows_of

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _lookup(spark, player: str, match_ids):
    item = ("player", player, ("name-" + player, "Innocent", "steam", None),
            ((([("match", m) for m in match_ids]),),))
    return spark.createDataFrame([(1, "steam", T0, "ids", player, 200, [item])], PLAYER_LOOKUPS)


def _stats(player: str):
    values = {f: 1 for f in STAT_FEATURES}
    values.update(damageDealt=100.0, longestKill=10.0, rideDistance=0.0, walkDistance=500.0, timeSurvived=900)
    return ("nick", player, *[float(values[f]) if f in ("damageDealt", "longestKill", "rideDistance", "walkDistance")
                              else int(values[f]) for f in STAT_FEATURES], "byplayer")


def _doc(doc_id: int, match_id: str, mode: str, player: str, landed=T0, tag=("steam", "squad", "normal")):
    data = ("match", match_id, (mode, "Map_Test", 1800, T0, "steam", False))
    included = [("participant", f"p{doc_id}", (None, "steam", _stats(player))), ("asset", "a", None)]
    return (doc_id, f"{match_id}.json", landed, data, included, tag)


def test_recent_cap_applies_before_the_mode_filter(spark):
    ids = [f"solo-{i:02d}" for i in range(50)] + ["squad-late"]
    docs = [_doc(i, m, "solo", "acc") for i, m in enumerate(ids[:50])] + [_doc(99, "squad-late", "squad", "acc")]
    out = history.player_match_history(_lookup(spark, "acc", ids), spark.createDataFrame(docs, MATCH_DOCS))
    assert out.count() == 0
    out = history.player_match_history(_lookup(spark, "acc", ids[49:]), spark.createDataFrame(docs, MATCH_DOCS))
    assert [r.match_id for r in out.collect()] == ["squad-late"]


def test_budget_skips_stored_and_invalid_matches(spark):
    lookups = _lookup(spark, "acc", ["a", "b", "c", "d", "e"])
    docs = spark.createDataFrame([_doc(1, "a", "squad", "acc")], MATCH_DOCS)
    body = '{"data": {"type": "match", "id": "%s", "attributes": {"gameMode": "squad"}}, "included": []}'
    files = spark.createDataFrame(
        [(1, "landing/steam/2026-03-01/b.json", T0, body.replace('"%s"', '"b"')[:40]),
         (2, "landing/steam/2026-03-01/c.json", T0, body % "c"),
         (3, "landing/steam/2026-03-01/d.json", T0, body % "d"),
         (4, "landing/steam/2026-03-01/e.json", T0, body % "e")], MATCH_FILES)
    valid = parse_match_payloads(files).where("status = 'ok'").select("match_id").distinct()
    pending = matches.pending_matches(lookups, docs).join(valid, "match_id", "left_semi")
    assert [(r.match_id, r.rank) for r in first_n_in_order(pending, 2).collect()] == [("c", 1), ("d", 2)]


def test_first_stored_document_keeps_its_tag(spark):
    later = T0 + dt.timedelta(days=3)
    docs = spark.createDataFrame([
        _doc(2, "m1", "squad", "acc", landed=later, tag=("steam", "duo", "abnormal")),
        _doc(1, "m1", "squad", "acc", landed=T0, tag=("steam", "squad", "normal")),
    ], MATCH_DOCS)
    row = matches.tag_provenance(docs).first()
    assert (row.match_id, row.game_mode, row.user_type, row.doc_count) == ("m1", "squad", "normal", 2)
    parts = matches.match_participants(docs).collect()
    assert len(parts) == 1 and parts[0].playerId == "acc"


def test_name_resolution_ignores_spacing_and_normal_form_not_case(spark):
    import unicodedata

    from matchguard.operators.profiles import resolve_players
    from matchguard.schemas import ANALYSIS_REQUESTS

    name = "강숲624"  # a made-up Hangul player name
    item = ("player", "account.b", (name, "Innocent", "steam", None), None)
    other = ("player", "account.a", ("Ghost", "Innocent", "steam", None), None)
    lookups = spark.createDataFrame([(1, "steam", T0, "name", name, 200, [item, other])], PLAYER_LOOKUPS)
    typed = [(1, " \t" + unicodedata.normalize("NFD", name) + "\t "), (2, name), (3, "ghost"),
             (4, "Ghost "), (5, None), (6, "Nobody")]
    requests = spark.createDataFrame([(i, "steam", t, T0, "s") for i, t in typed], ANALYSIS_REQUESTS)
    got = {r.request_id: r.playerId for r in resolve_players(requests, lookups).collect()}
    assert got == {1: "account.b", 2: "account.b", 4: "account.a"}


def test_filters_inside_documents_drop_the_same_rows_as_filters_after(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/match_docs.parquet")
    after = matches.activity_filter(matches.game_mode_filter(matches.match_participants(docs)))
    inside = matches.match_participants(docs, modes=MODEL_GAME_MODES, eligible=lambda s: matches.is_active(
        s["damageDealt"], s["timeSurvived"]))
    assert rows_of(inside) == rows_of(after) != []

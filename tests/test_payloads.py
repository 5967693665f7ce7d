"""Payload classification on bodies written here; every body is made up for the test."""

from matchguard.sources.payloads import payload_status

OK_BODY = ('{"data": {"type": "match", "id": "m1", "attributes": {"gameMode": "squad", '
           '"createdAt": "2026-02-01T14:35:32Z"}}, "included": [{"type": "participant", '
           '"attributes": {"stats": {"playerId": "p1", "kills": 2, "damageDealt": NaN}}}, '
           '{"type": "roster", "attributes": {"stats": {"rank": 1}}}], "links": {}}')


def test_statuses(spark):
    bodies = [
        (1, "landing/steam/2026-02-01/m1.json", OK_BODY),
        (2, "landing/steam/2026-02-01/m2.json", OK_BODY[:120]),
        (3, "landing/steam/2026-02-01/m3.json", '{"errors": [{"title": "Too Many Requests"}]}'),
        (4, "landing/steam/2026-02-01/m4.json", "  \t "),
        (5, "landing/steam/2026-02-01/m5.json", None),
        (6, "landing/steam/2026-02-01/m6.json", '{"data": "x", "included": []}'),
        (7, "landing/steam/2026-02-01/m7.json", "[1, 2]"),
        (8, "landing/kakao/2026-02-01/m8.json", OK_BODY.replace('"id": "m1", ', "")),
        (9, "landing/kakao/2026-02-01/m9.json", '{"included": []}'),
    ]
    df = spark.createDataFrame(bodies, "file_id long, path string, body string").selectExpr(
        "file_id", "path", "current_timestamp() AS arrived_at", "body")
    got = {r.file_id: r for r in payload_status(df).collect()}
    assert {k: v.status for k, v in got.items()} == {
        1: "ok", 2: "malformed", 3: "error_payload", 4: "empty", 5: "empty", 6: "missing_key",
        7: "missing_key", 8: "ok", 9: "missing_key"}
    assert (got[1].match_id, got[1].gameMode, got[1].participant_count) == ("m1", "squad", 1)
    assert got[8].match_id == "m8"
    assert got[2].match_id is None


def test_every_truncation_of_a_valid_body_is_rejected(spark):
    cuts = sorted(set(range(1, len(OK_BODY), 7)) | {len(OK_BODY) - 1})
    rows = [(i, f"landing/steam/2026-02-01/t{i}.json", OK_BODY[:c]) for i, c in enumerate(cuts)]
    rows.append((len(rows), "landing/steam/2026-02-01/full.json", OK_BODY))
    df = spark.createDataFrame(rows, "file_id long, path string, body string").selectExpr(
        "file_id", "path", "current_timestamp() AS arrived_at", "body")
    got = {r.file_id: r.status for r in payload_status(df).collect()}
    assert got.pop(len(rows) - 1) == "ok"
    assert set(got.values()) == {"malformed"}


def test_status_depends_on_completeness_and_shape_alone(spark):
    cases = {
        OK_BODY.replace('"kills": 2', '"kills": 2.5'): "ok", OK_BODY.replace("2026-02-01T14:35:32Z", "some day"): "ok",
        OK_BODY + " \n": "ok", OK_BODY + " junk": "malformed", OK_BODY + OK_BODY: "malformed",
        OK_BODY + "]": "malformed", OK_BODY + "}": "malformed", OK_BODY + "] [": "malformed", OK_BODY + ', "a": 1': "malformed",
        OK_BODY + ", 1": "malformed", '{"errors": null}': "error_payload", '{"errors": [], "data": null}': "missing_key",
        '{"data": {}, "included": {}}': "missing_key", '{"data": "{}", "included": []}': "missing_key", "7": "missing_key",
        '{"data": {}, "included": []}': "ok", "null": "missing_key",
        "{'data': {}, 'included': []}": "malformed", "['a']": "malformed",
    }
    rows = [(i, f"landing/steam/2026-02-01/t{i}.json", body) for i, body in enumerate(cases)]
    df = spark.createDataFrame(rows, "file_id long, path string, body string").selectExpr(
        "file_id", "path", "current_timestamp() AS arrived_at", "body")
    got = {r.file_id: r for r in payload_status(df).collect()}
    assert {b: got[i].status for i, b in enumerate(cases)} == cases
    assert (got[0].match_id, got[0].gameMode, got[0].participant_count) == ("m1", "squad", 1)

"""SQL statements that state what the batch jobs return, runnable on DuckDB over the
same tables (each registered as a view under its table name).

They are a second, independent formulation of the jobs in plain SQL, used to check the
Spark plans row by row. Shared steps are written once as common table expressions.
"""

from matchguard.config import SERVING_FEATURES, STAT_FEATURES

_DOUBLES = ("damageDealt", "longestKill", "rideDistance", "walkDistance")


def _stat(name: str, src: str = "s") -> str:
    if name in _DOUBLES:
        return f"CASE WHEN isnan({src}.{name}) THEN NULL ELSE {src}.{name} END AS {name}"
    return f"{src}.{name} AS {name}"


PROFILE_ITEMS = """profile_items AS (
  SELECT request_id, platform, requested_at, pos, item.id AS playerId,
         item.attributes.name AS name, item.attributes.banType AS banType,
         item.relationships.matches.data AS matches
  FROM (SELECT request_id, platform, requested_at, generate_subscripts(data, 1) - 1 AS pos,
               unnest(data) AS item
        FROM player_lookups WHERE status = 200 AND data IS NOT NULL) t
)"""

LATEST_BY_PLAYER = """latest_player AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY playerId
                                 ORDER BY requested_at DESC, request_id DESC, pos ASC) AS rn
    FROM profile_items WHERE playerId IS NOT NULL) t WHERE rn = 1
)"""

LATEST_BY_PLATFORM = """latest_platform AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, playerId
                                 ORDER BY requested_at DESC, request_id DESC, pos ASC) AS rn
    FROM profile_items WHERE playerId IS NOT NULL) t WHERE rn = 1
)"""

RECENT_DISTINCT = """recent AS (
  SELECT playerId, match_id, CAST(min(match_pos) AS INTEGER) AS match_pos FROM (
    SELECT playerId, match_pos, m.id AS match_id FROM (
      SELECT playerId, generate_subscripts(matches, 1) - 1 AS match_pos, unnest(matches) AS m
      FROM latest_player WHERE matches IS NOT NULL) t) u
  WHERE match_pos < 50 AND match_id IS NOT NULL
  GROUP BY playerId, match_id
)"""

PARTICIPANTS = f"""docs AS (
  SELECT doc_id, landed_at, coalesce(data.id, regexp_replace(file_name, '\\.json$', '')) AS match_id,
         data.attributes.gameMode AS gameMode, included
  FROM match_docs
), first_docs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY landed_at, doc_id) AS rn
                 FROM docs) t WHERE rn = 1
), doc_items AS (
  SELECT match_id, gameMode, generate_subscripts(included, 1) AS ipos, unnest(included) AS it
  FROM first_docs WHERE included IS NOT NULL
), doc_parts AS (
  SELECT match_id, gameMode, ipos, it.attributes.stats AS s FROM doc_items
  WHERE it.type = 'participant' AND it.attributes.stats IS NOT NULL
    AND it.attributes.stats.playerId IS NOT NULL
), participants AS (
  SELECT match_id, gameMode, s.playerId AS playerId, {", ".join(_stat(f) for f in STAT_FEATURES)}
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id, s.playerId ORDER BY ipos) AS rn
        FROM doc_parts) t WHERE rn = 1
)"""

HISTORY = f"""history AS (
  SELECT r.playerId, r.match_id, r.match_pos, p.gameMode, {", ".join("p." + f for f in SERVING_FEATURES)}
  FROM recent r JOIN participants p ON p.match_id = r.match_id AND p.playerId = r.playerId
  WHERE p.gameMode IN ('squad', 'squad-fpp') AND p.damageDealt > 0 AND p.timeSurvived >= 240
)"""

def _long(src: str, keys: str, features) -> str:
    """Rows of ``src`` as (keys, feature, value), one per feature, nulls kept."""
    entries = ", ".join(f"struct_pack(feature := '{f}', value := CAST({f} AS DOUBLE))" for f in features)
    return (f"SELECT {keys}, e.feature AS feature, e.value AS value "
            f"FROM (SELECT {keys}, unnest([{entries}]) AS e FROM {src}) t")


HISTORY_CTES = ",\n".join([PROFILE_ITEMS, LATEST_BY_PLAYER, RECENT_DISTINCT, PARTICIPANTS, HISTORY])

PLAYER_MATCH_HISTORY_SQL = f"WITH {HISTORY_CTES}\nSELECT * FROM history"

MATCH_PARTICIPANTS_SQL = f"WITH {PARTICIPANTS}\nSELECT * FROM participants"

RECENT_MATCHES_SQL = f"""WITH {PROFILE_ITEMS}, {LATEST_BY_PLAYER}
SELECT playerId, CAST(match_pos AS INTEGER) AS match_pos, m.id AS match_id FROM (
  SELECT playerId, generate_subscripts(matches, 1) - 1 AS match_pos, unnest(matches) AS m
  FROM latest_player WHERE matches IS NOT NULL) t
WHERE match_pos < 50"""

BAN_STATUS_SQL = f"""WITH {PROFILE_ITEMS}
SELECT request_id, CAST(pos AS INTEGER) AS pos, playerId, banType,
       coalesce(banType <> 'Innocent', false) AS is_banned
FROM profile_items"""

COHORT_FILTER_SQL = f"""WITH {PROFILE_ITEMS}, {LATEST_BY_PLATFORM}
SELECT platform, playerId, requested_at AS as_of,
       CASE WHEN coalesce(banType <> 'Innocent', false) THEN 'abnormal' ELSE 'normal' END AS cohort
FROM latest_platform"""

PLAYER_MATCH_EDGES_SQL = f"""WITH {PROFILE_ITEMS}, {LATEST_BY_PLATFORM}
SELECT platform, playerId, CAST(match_pos AS INTEGER) AS match_pos, m.id AS match_id FROM (
  SELECT platform, playerId, generate_subscripts(matches, 1) - 1 AS match_pos, unnest(matches) AS m
  FROM latest_platform WHERE matches IS NOT NULL) t
WHERE m.id IS NOT NULL"""

DISTINCT_MATCH_IDS_SQL = f"""WITH {PROFILE_ITEMS}, {LATEST_BY_PLATFORM}
SELECT match_id, count(DISTINCT playerId) AS n_players FROM (
  SELECT playerId, unnest(matches).id AS match_id FROM latest_platform
  WHERE platform = 'kakao' AND NOT coalesce(banType <> 'Innocent', false) AND matches IS NOT NULL) t
WHERE match_id IS NOT NULL GROUP BY match_id"""

PENDING_MATCHES_SQL = f"""WITH {PROFILE_ITEMS},
listed AS (SELECT DISTINCT match_id FROM (SELECT unnest(matches).id AS match_id FROM profile_items
                                          WHERE matches IS NOT NULL) t WHERE match_id IS NOT NULL),
stored AS (SELECT DISTINCT coalesce(data.id, regexp_replace(file_name, '\\.json$', '')) AS match_id
           FROM match_docs)
SELECT match_id FROM listed WHERE match_id NOT IN (SELECT match_id FROM stored)"""

TAG_PROVENANCE_SQL = """WITH docs AS (
  SELECT coalesce(data.id, regexp_replace(file_name, '\\.json$', '')) AS match_id, landed_at, doc_id,
         pipeline_settings AS ps FROM match_docs)
SELECT match_id, arg_min(ps.platform, (landed_at, doc_id)) AS platform,
       arg_min(ps.game_mode, (landed_at, doc_id)) AS game_mode,
       arg_min(ps.user_type, (landed_at, doc_id)) AS user_type, count(*) AS doc_count
FROM docs GROUP BY match_id"""

LEADERBOARD_PLAYERS_SQL = """SELECT board_id, CAST(pos AS INTEGER) AS pos, it.id AS player_id, it.attributes.rank AS rank
FROM (SELECT board_id, generate_subscripts(included, 1) - 1 AS pos, unnest(included) AS it
      FROM leaderboards WHERE included IS NOT NULL) t
WHERE it.type = 'player'"""

_LISTED = f"""listed AS (
  SELECT DISTINCT l.board_id, b.platform, l.player_id FROM ({LEADERBOARD_PLAYERS_SQL}) l
  JOIN leaderboards b ON b.board_id = l.board_id WHERE l.player_id IS NOT NULL
), profiles AS (
  SELECT l.board_id, l.player_id, p.name, p.banType, coalesce(p.banType <> 'Innocent', false) AS is_banned
  FROM listed l JOIN latest_platform p ON p.platform = l.platform AND p.playerId = l.player_id
)"""

LEADERBOARD_PROFILES_SQL = f"WITH {PROFILE_ITEMS}, {LATEST_BY_PLATFORM}, {_LISTED}\nSELECT * FROM profiles"

LEADERBOARD_BAN_SHARE_SQL = f"""WITH {PROFILE_ITEMS}, {LATEST_BY_PLATFORM}, {_LISTED},
players AS (SELECT board_id, count(DISTINCT player_id) AS players FROM ({LEADERBOARD_PLAYERS_SQL}) x
            GROUP BY board_id),
prof AS (SELECT board_id, count(*) AS profiled, count(*) FILTER (WHERE is_banned) AS banned
         FROM profiles GROUP BY board_id)
SELECT b.board_id, b.platform, b.game_mode, b.fetched_at, coalesce(players, 0) AS players,
       coalesce(profiled, 0) AS profiled, coalesce(banned, 0) AS banned,
       CAST(banned AS DOUBLE) / nullif(profiled, 0) AS share
FROM leaderboards b LEFT JOIN players USING (board_id) LEFT JOIN prof USING (board_id)
WHERE b.included IS NOT NULL"""

PLAYER_FEATURE_MEANS_SQL = f"""WITH {HISTORY_CTES}
SELECT playerId, feature, avg(value) AS mean FROM ({_long("history", "playerId", SERVING_FEATURES)}) l
GROUP BY playerId, feature"""

ANOMALY_FLAGS_SQL = f"""WITH {HISTORY_CTES},
thr AS (SELECT playerId, quantile_cont(damageDealt, 0.99) AS t_d, quantile_cont(kills, 0.99) AS t_k,
               quantile_cont(longestKill, 0.99) AS t_l FROM history GROUP BY playerId)
SELECT h.playerId, h.match_id, coalesce(h.damageDealt >= t_d, false) AS damageDealt_anomaly,
       coalesce(h.kills >= t_k, false) AS kills_anomaly,
       coalesce(h.longestKill >= t_l, false) AS longestKill_anomaly
FROM history h JOIN thr USING (playerId)"""

POPULATION_PERCENTILE_SQL = f"""WITH {HISTORY_CTES},
means AS (SELECT playerId, avg(CAST(kills AS DOUBLE)) AS mean FROM history GROUP BY playerId
          HAVING count(kills) > 0),
pop AS (SELECT CAST(kills AS DOUBLE) AS v FROM population WHERE kills IS NOT NULL),
n AS (SELECT count(*) AS n FROM pop)
SELECT playerId, mean,
       50.0 * (lo + le + CASE WHEN le > lo THEN 1 ELSE 0 END) / n AS percentile
FROM (SELECT m.playerId, m.mean,
             (SELECT count(*) FROM pop WHERE v < m.mean) AS lo,
             (SELECT count(*) FROM pop WHERE v <= m.mean) AS le,
             (SELECT n FROM n) AS n
      FROM means m) t"""

_POP_CLEAN = ", ".join(
    f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" if f in _DOUBLES else f for f in STAT_FEATURES)

COHORT_MEANS_SQL = f"""WITH p AS (SELECT banned, {_POP_CLEAN} FROM population),
long AS ({_long("p", "banned", STAT_FEATURES)})
SELECT banned, feature, avg(value) AS mean, count(value) AS n FROM long GROUP BY banned, feature
UNION ALL
SELECT banned, 'win_rate', CAST(count(*) FILTER (WHERE winPlace = 1) AS DOUBLE) / nullif(count(winPlace), 0),
       count(winPlace)
FROM p GROUP BY banned"""

SURVIVAL_KILLS_DENSITY_SQL = """SELECT banned, CAST(floor(timeSurvived / 60) AS BIGINT) AS minute, kills, count(*) AS rows
FROM population WHERE timeSurvived IS NOT NULL AND kills IS NOT NULL GROUP BY ALL"""

RECIPROCAL_RANKS_SQL = """SELECT row_id, 1.0 / nullif(CAST(killPlace AS DOUBLE), 0) AS killPlace_inv,
       1.0 / nullif(CAST(winPlace AS DOUBLE), 0) AS winPlace_inv FROM population"""

DROP_INCOMPLETE_SQL = "SELECT row_id FROM population WHERE " + " AND ".join(
    f"{f} IS NOT NULL AND NOT isnan({f})" if f in _DOUBLES else f"{f} IS NOT NULL" for f in SERVING_FEATURES)

_TRAINING_STATS = ["DBNOs", "assists", "boosts", "damageDealt", "headshotKills", "heals", "killPlace",
                   "killStreaks", "kills", "longestKill", "rideDistance", "roadKills", "timeSurvived",
                   "vehicleDestroys", "walkDistance", "winPlace"]

EXPLODE_PARTICIPANTS_SQL = f"""SELECT record_id, CAST(pos AS INTEGER) AS pos, source, p.playerId AS playerId,
       {", ".join(f"p.{f} AS {f}" for f in _TRAINING_STATS)}
FROM (SELECT record_id, source, generate_subscripts(participants, 1) - 1 AS pos, unnest(participants) AS p
      FROM training_records WHERE participants IS NOT NULL) t"""

LABEL_AND_UNION_SQL = f"""SELECT record_id, pos, playerId, CASE source WHEN 'banned' THEN 1 ELSE 0 END AS banned
FROM ({EXPLODE_PARTICIPANTS_SQL}) e WHERE source IN ('normal', 'banned')"""

_TF = ["DBNOs", "assists", "boosts", "damageDealt", "headshotKills", "killPlace", "killStreaks", "kills",
       "longestKill", "rideDistance", "roadKills", "timeSurvived", "vehicleDestroys", "winPlace"]

PREPARE_TRAINING_ROWS_SQL = f"""SELECT record_id, pos, {", ".join(
    f"1.0 / CAST({f} AS DOUBLE) AS {f}" if f in ("killPlace", "winPlace") else f for f in _TF)},
       CASE source WHEN 'banned' THEN 1 ELSE 0 END AS banned
FROM ({EXPLODE_PARTICIPANTS_SQL}) e
WHERE source IN ('normal', 'banned') AND {" AND ".join(
    f"{f} IS NOT NULL AND NOT isnan({f})" if f in _DOUBLES else f"{f} IS NOT NULL" for f in _TF)}
  AND killPlace <> 0 AND winPlace <> 0"""

RESOLVE_PLAYERS_SQL = f"""WITH {PROFILE_ITEMS},
cand AS (SELECT platform, regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g') AS nm,
                min(playerId) AS playerId
         FROM profile_items WHERE playerId IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT r.request_id, c.playerId
FROM analysis_requests r
JOIN cand c ON c.platform = r.platform
           AND c.nm = regexp_replace(nfc_normalize(r.player_name), '^\\s+|\\s+$', '', 'g')
WHERE r.player_name IS NOT NULL"""

_LONG_POP = f"""p AS (SELECT row_id, playerId, banned, {_POP_CLEAN} FROM population),
long AS (SELECT * FROM ({_long("p", "row_id, playerId, banned", STAT_FEATURES)}) u
         WHERE value IS NOT NULL)"""

FEATURE_DISTRIBUTIONS_SQL = f"""WITH {_LONG_POP},
stats AS (SELECT banned, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
                 min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                 quantile_cont(value, 0.75) AS q3, max(value) AS max FROM long GROUP BY banned, feature),
bins AS (SELECT l.banned, l.feature,
                CASE WHEN s.max = s.min THEN 0
                     ELSE least(CAST(floor((l.value - s.min) / (s.max - s.min) * 10) AS INTEGER), 9) END AS b,
                count(*) AS c
         FROM long l JOIN stats s USING (banned, feature) GROUP BY ALL),
hist AS (SELECT banned, feature,
                list_transform(range(10), lambda i: coalesce(map_from_entries(list({{'k': b, 'v': c}}))[i], 0)) AS hist
         FROM bins GROUP BY banned, feature)
SELECT s.*, CAST(h.hist AS BIGINT[]) AS hist FROM stats s JOIN hist h USING (banned, feature)"""

BANNED_PLAYER_ZSCORES_SQL = f"""WITH {_LONG_POP},
ref AS (SELECT feature, avg(value) AS m, stddev_samp(value) AS sd FROM long WHERE banned = 0 GROUP BY feature),
players AS (SELECT playerId FROM population GROUP BY playerId HAVING max(banned) = 1),
feats AS (SELECT unnest([{", ".join(repr(f) for f in STAT_FEATURES)}]) AS feature),
pm AS (SELECT pl.playerId, f.feature,
              (SELECT avg(value) FROM long l WHERE l.playerId = pl.playerId AND l.feature = f.feature) AS player_mean
       FROM players pl, feats f)
SELECT pm.playerId, pm.feature, pm.player_mean,
       CASE WHEN r.sd <> 0 AND pm.player_mean IS NOT NULL THEN (pm.player_mean - r.m) / r.sd END AS z,
       coalesce(abs(CASE WHEN r.sd <> 0 AND pm.player_mean IS NOT NULL THEN (pm.player_mean - r.m) / r.sd END) >= 3,
                false) AS flagged
FROM pm LEFT JOIN ref r USING (feature)"""

_FENCE_COLS = ("kills", "damageDealt", "headshotKills")

OUTLIER_FILTER_SQL = f"""WITH p AS (SELECT row_id, banned, {_POP_CLEAN} FROM population),
q AS (SELECT banned, {", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}"
                                 for c in _FENCE_COLS)} FROM p GROUP BY banned)
SELECT row_id FROM p JOIN q USING (banned)
WHERE {" AND ".join(f"{c} IS NOT NULL AND {c} BETWEEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
                    f"AND q3_{c} + 1.5 * (q3_{c} - q1_{c})" for c in _FENCE_COLS)}"""

_CORR_COLS = list(STAT_FEATURES) + ["banned"]

FEATURE_CORRELATIONS_SQL = "WITH p AS (SELECT " + ", ".join(
    f"CAST(CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS DOUBLE) AS {f}" if f in _DOUBLES
    else f"CAST({f} AS DOUBLE) AS {f}" for f in _CORR_COLS) + " FROM population)\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
    f"AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN corr({a}, {b}) END AS r FROM p"
    for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])

# Oracle statements by job name.
SQL_BY_JOB = {
    "match_participants": MATCH_PARTICIPANTS_SQL,
    "ban_status": BAN_STATUS_SQL,
    "cohort_filter": COHORT_FILTER_SQL,
    "player_match_edges": PLAYER_MATCH_EDGES_SQL,
    "distinct_match_ids": DISTINCT_MATCH_IDS_SQL,
    "pending_matches": PENDING_MATCHES_SQL,
    "tag_provenance": TAG_PROVENANCE_SQL,
    "leaderboard_players": LEADERBOARD_PLAYERS_SQL,
    "leaderboard_profiles": LEADERBOARD_PROFILES_SQL,
    "leaderboard_ban_share": LEADERBOARD_BAN_SHARE_SQL,
    "cohort_means": COHORT_MEANS_SQL,
    "survival_kills_density": SURVIVAL_KILLS_DENSITY_SQL,
    "reciprocal_ranks": RECIPROCAL_RANKS_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "explode_participants": EXPLODE_PARTICIPANTS_SQL,
    "label_and_union": LABEL_AND_UNION_SQL,
    "prepare_training_rows": PREPARE_TRAINING_ROWS_SQL,
    "feature_distributions": FEATURE_DISTRIBUTIONS_SQL,
    "banned_player_zscores": BANNED_PLAYER_ZSCORES_SQL,
    "outlier_filter": OUTLIER_FILTER_SQL,
    "feature_correlations": FEATURE_CORRELATIONS_SQL,
}


def _ttest_sql(variant: str) -> str:
    parts = []
    for f in STAT_FEATURES:
        v = f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END" if f in _DOUBLES else f
        parts.append(f"""SELECT '{f}' AS feature,
  count({v}) FILTER (WHERE banned = 0) AS n_0, count({v}) FILTER (WHERE banned = 1) AS n_1,
  avg({v}) FILTER (WHERE banned = 0) AS mean_0, avg({v}) FILTER (WHERE banned = 1) AS mean_1,
  var_samp({v}) FILTER (WHERE banned = 0) AS v_0, var_samp({v}) FILTER (WHERE banned = 1) AS v_1
FROM population""")
    base = "\nUNION ALL\n".join(parts)
    ok = "n_0 >= 2 AND n_1 >= 2 AND NOT (v_0 = 0 AND v_1 = 0)"
    if variant == "welch":
        t = "(mean_1 - mean_0) / sqrt(v_1 / n_1 + v_0 / n_0)"
        df = ("(v_1 / n_1 + v_0 / n_0) * (v_1 / n_1 + v_0 / n_0) / "
              "((v_1 / n_1) * (v_1 / n_1) / (n_1 - 1) + (v_0 / n_0) * (v_0 / n_0) / (n_0 - 1))")
    else:
        sp = "((n_0 - 1) * v_0 + (n_1 - 1) * v_1) / (n_0 + n_1 - 2)"
        t = f"(mean_1 - mean_0) / sqrt({sp} * (1.0 / n_0 + 1.0 / n_1))"
        df = "CAST(n_0 + n_1 - 2 AS DOUBLE)"
    return (f"SELECT feature, n_0, n_1, mean_0, mean_1, CASE WHEN {ok} THEN {t} END AS t, "
            f"CASE WHEN {ok} THEN {df} END AS df FROM ({base}) s")


# t and degrees of freedom of the two t-test variants (the p-value is checked separately).
COHORT_TTEST_SQL = _ttest_sql("welch")
COHORT_TTEST_POOLED_SQL = _ttest_sql("pooled")


BAN_TRANSITIONS_SQL = f"""WITH {PROFILE_ITEMS},
items AS (SELECT *, coalesce(banType <> 'Innocent', false) AS banned FROM profile_items WHERE playerId IS NOT NULL),
firsts AS (SELECT platform, playerId, count(*) AS lookups, min(requested_at) AS first_seen,
                  min(requested_at) FILTER (WHERE banned) AS first_banned_at,
                  arg_min(banType, (requested_at, request_id, pos)) FILTER (WHERE banned) AS ban_type
           FROM items GROUP BY platform, playerId)
SELECT f.platform, f.playerId, f.lookups, f.first_seen,
       (SELECT max(i.requested_at) FROM items i WHERE i.platform = f.platform AND i.playerId = f.playerId
                AND NOT i.banned AND i.requested_at < f.first_banned_at) AS last_innocent_at,
       f.first_banned_at, f.ban_type
FROM firsts f WHERE f.first_banned_at IS NOT NULL"""

MATCH_LANDING_LAG_SQL = """WITH lag AS (
  SELECT coalesce(data.attributes.shardId, pipeline_settings.platform) AS platform,
         (epoch_us(landed_at) - epoch_us(data.attributes.createdAt)) / 3.6e9 AS lag_hours
  FROM match_docs)
SELECT platform, count(*) AS documents, quantile_cont(lag_hours, 0.5) AS median_lag_hours,
       quantile_cont(lag_hours, 0.95) AS p95_lag_hours, max(lag_hours) AS max_lag_hours,
       CAST(count(*) FILTER (WHERE lag_hours >= 240) AS DOUBLE) / count(*) AS late_share
FROM lag WHERE lag_hours IS NOT NULL AND platform IS NOT NULL GROUP BY platform"""

_BANNED = f"""{PROFILE_ITEMS}, {LATEST_BY_PLAYER}, {PARTICIPANTS},
banned AS (SELECT playerId FROM latest_player WHERE banType <> 'Innocent')"""

PLAYER_GROUPS_SQL = f"""WITH RECURSIVE {_BANNED},
often AS (SELECT playerId, count(*) AS n FROM participants GROUP BY playerId),
links AS (SELECT x.playerId AS a, y.playerId AS b FROM participants x
          JOIN participants y ON x.match_id = y.match_id AND x.playerId <> y.playerId
          JOIN often p ON p.playerId = x.playerId JOIN often q ON q.playerId = y.playerId
          GROUP BY x.playerId, y.playerId HAVING count(*) >= greatest(2, max(p.n) / 2, max(q.n) / 2)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS playerId, min(b) AS group_id FROM reached GROUP BY a)
SELECT playerId, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) FILTER (WHERE playerId IN (SELECT playerId FROM banned)) OVER (PARTITION BY group_id) AS group_banned
FROM groups"""

BANNED_PLAYER_EXPOSURE_SQL = f"""WITH {_BANNED},
dated AS (SELECT strftime(data.attributes.createdAt, '%Y-%m') AS month, p.gameMode, p.match_id, p.playerId,
                 p.playerId IN (SELECT playerId FROM banned) AS is_banned
          FROM participants p JOIN first_docs f USING (match_id) JOIN match_docs USING (doc_id)
          WHERE data.attributes.createdAt IS NOT NULL),
met AS (SELECT *, bool_or(is_banned) OVER (PARTITION BY match_id) AS spoiled FROM dated)
SELECT month, gameMode, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (WHERE spoiled) AS spoiled_matches,
       count(DISTINCT playerId) FILTER (WHERE NOT is_banned) AS players,
       count(DISTINCT playerId) FILTER (WHERE NOT is_banned AND spoiled) AS exposed_players,
       exposed_players / nullif(players, 0) AS exposed_share
FROM met GROUP BY month, gameMode"""

SQL_BY_JOB["player_groups"] = PLAYER_GROUPS_SQL
SQL_BY_JOB["banned_player_exposure"] = BANNED_PLAYER_EXPOSURE_SQL
SQL_BY_JOB["ban_transitions"] = BAN_TRANSITIONS_SQL
SQL_BY_JOB["match_landing_lag"] = MATCH_LANDING_LAG_SQL

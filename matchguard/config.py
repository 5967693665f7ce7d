"""Feature lists, game modes and default thresholds shared by all jobs."""

# The 16 numeric participant stats carried by every population / match row, in table order.
STAT_FEATURES = [
    "DBNOs", "assists", "boosts", "damageDealt", "headshotKills", "heals", "killPlace",
    "killStreaks", "kills", "longestKill", "rideDistance", "roadKills", "timeSurvived",
    "vehicleDestroys", "walkDistance", "winPlace",
]

# Features the trainer fits on (ranks are inverted before fitting).
TRAINING_FEATURES = [
    "DBNOs", "assists", "boosts", "damageDealt", "headshotKills", "killPlace", "killStreaks",
    "kills", "longestKill", "rideDistance", "roadKills", "timeSurvived", "vehicleDestroys",
    "winPlace",
]

# Features the analyzer scores on (ranks stay raw).
SERVING_FEATURES = [
    "DBNOs", "assists", "boosts", "damageDealt", "headshotKills", "killPlace", "killStreaks",
    "kills", "longestKill", "rideDistance", "timeSurvived", "winPlace", "heals", "walkDistance",
]

RANK_FEATURES = ["killPlace", "winPlace"]

DOUBLE_FEATURES = {"damageDealt", "longestKill", "rideDistance", "walkDistance"}

# Game modes the models were built for; compared exactly.
MODEL_GAME_MODES = ["squad", "squad-fpp"]

# Activity filter: damage strictly above, survival (seconds) at or above.
MIN_DAMAGE = 0.0
MIN_SURVIVAL_SECONDS = 240

# The analyzer looks at this many most recent listed matches per player.
RECENT_MATCHES = 50

# Probability threshold for a positive prediction, and the risk tier boundaries.
PREDICTION_THRESHOLD = 0.5
SUSPECT_FROM = 0.5
CERTAIN_FROM = 0.7

# Features checked for per-player anomalies, and the per-player percentile used.
ANOMALY_FEATURES = ["damageDealt", "kills", "longestKill"]
ANOMALY_PERCENTILE = 0.99

# Ban status value meaning "not banned".
INNOCENT = "Innocent"

DEFAULT_SEED = 42
TEST_SHARE = 0.3
CV_FOLDS = 3

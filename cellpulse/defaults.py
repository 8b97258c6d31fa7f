"""Default live map settings for operators and jobs."""

from datetime import timedelta

from cellpulse.functions.times import SlidingWindow

# A cell is 0.0001 degrees wide, about eleven metres at the equator.
CELLS_PER_DEGREE = 10_000

# Refresh the map every two seconds with posts from the last five seconds.
WINDOW = SlidingWindow(length=timedelta(seconds=5), slide=timedelta(seconds=2))

# Age at which an entry expires from its cell.
TTL = timedelta(seconds=6)

# A post that takes longer than this to arrive is late.
ALLOWED_DELAY = timedelta(seconds=10)

# Micro-batch trigger interval for running streams.
BATCH_INTERVAL = timedelta(seconds=1)

# Output compression codec. A cell's summaries repeat the same texts, and zstd matches repeats of
# any length, so a hot cell's storage grows linearly with its post count rather than quadratically.
COMPRESSION = "zstd"

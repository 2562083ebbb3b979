"""encore: a Spark-native star-schema loader and report library for music-app activity logs.

Raw JSON activity logs and a song catalog are loaded into typed staging tables, turned
into a song-play fact table with user, song, artist and time dimensions, and reported
on. Everything runs as DataFrame plans so Catalyst and adaptive execution choose the
physical strategy.
"""

__version__ = "0.1.0"

"""Spark jobs for harvested video-platform data.

Raw API response pages are landed, validated and flattened into typed
warehouse tables (channels, playlists, videos, comments); reports and
audits then run over those tables as DataFrame plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]

"""Reusable DataFrame operators: type-2 histories, cumulative snapshots, activity
compaction, lifecycle states, sessions, streaks and report shapes."""

"""Data models that transform raw rows through staging into delays, facts, marts, visits and trips."""

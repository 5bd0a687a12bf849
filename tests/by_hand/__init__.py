"""Tests that run each job on a few synthetic rows and compare with hand-computed results.

The rows cover each job's ties, nulls and boundary conditions. A lead with predicted sales s is
valued at 6,000 + 0.6 s.
"""

"""Query plans: reports, quality rules, profiles and context joins."""

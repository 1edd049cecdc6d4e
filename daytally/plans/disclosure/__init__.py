"""Disclosure control: reports and files safe for external release, and erasure of withdrawn respondents' data."""

"""Adoption rates, time to adoption and post-adoption returns."""

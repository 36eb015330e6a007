"""Sender mobility analytics: city tracks, stays, trips and stay points."""

"""Listings and analyses of batches, providers, prices and costs."""

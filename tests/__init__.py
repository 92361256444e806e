"""Test suite for runledger."""

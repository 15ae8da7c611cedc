"""Tests for the training data preparation operators. All test texts are synthetic."""

"""Tests of hirelake. Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."""

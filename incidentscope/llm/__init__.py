"""Operators for preparing language-model training data: tokenizing, filtering, matching and scoring documents."""

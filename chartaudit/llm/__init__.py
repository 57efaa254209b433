"""Preparing documents for language-model training: filtering, removing
duplicates, scanning for secrets, mixing sources and writing token ids."""

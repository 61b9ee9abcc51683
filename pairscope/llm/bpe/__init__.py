"""Byte-pair encoding (BPE) with published vocabularies: encoding, decoding and token counting."""

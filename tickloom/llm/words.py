"""Word tokenization of UTF-8 bytes, ignoring ASCII case and punctuation."""

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces. Byte offsets are preserved.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(NORMALIZATION_TABLE).split()

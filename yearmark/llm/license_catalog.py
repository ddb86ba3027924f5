"""Catalog of licences, their usage categories and the phrases that identify them in notices."""

from enum import IntEnum


class UsageCategory(IntEnum):
    """Usage permitted by a licence; higher values are more permissive."""

    RESERVED = 0
    UNKNOWN = 1
    LIMITED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5


# Lower-case SPDX identifier prefixes. LIMITED forbids commercial use or derivative works.
FAMILIES_BY_USAGE = {
    UsageCategory.PERMISSIVE: "0bsd apache bsd bsl cc-by cc0 isc mit public-domain unlicense zlib",
    UsageCategory.WEAK_COPYLEFT: "cddl epl lgpl mpl",
    UsageCategory.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl",
    UsageCategory.LIMITED: "cc-by-nc cc-by-nd",
    UsageCategory.RESERVED: "all-rights-reserved proprietary",
}
USAGE_BY_FAMILY = {
    family: usage
    for usage, families in FAMILIES_BY_USAGE.items()
    for family in families.split()
}

# Licence exceptions that allow other code to link against copyleft code.
LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

SPDX_TAG = "spdx license identifier"

# Phrases that identify a licence family, regardless of version.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Phrases that map directly to a licence label, with no version variants.
UNVERSIONED_PHRASES = {
    "mit licence": "mit",
    "mit licensed": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "bsl-1.0",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "cc0 1 0": "cc0-1.0",
    "all rights reserved": "all-rights-reserved",
    "alle rechte vorbehalten": "all-rights-reserved",
    "tous droits réservés": "all-rights-reserved",
    "todos los derechos reservados": "all-rights-reserved",
    "proprietary and confidential": "proprietary",
}

# Versioned licences: each family maps to its names in notices and its known versions.
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
VERSIONED_LICENSES = {
    "apache": (("apache license", "apache licence"), ("1.1", "2.0")),
    "gpl": (
        ("general public license", "general public licence", "gnu gpl"),
        ("2.0", "3.0"),
    ),
    "lgpl": (("lesser general public license", "gnu lgpl"), ("2.1", "3.0")),
    "agpl": (("affero general public license", "gnu agpl"), ("3.0",)),
    "gfdl": (("free documentation license",), ("1.2", "1.3")),
    "mpl": (("mozilla public license",), ("1.1", "2.0")),
    "epl": (("eclipse public license",), ("1.0", "2.0")),
    "cc-by": (("cc by", "creative commons attribution"), CC_VERSIONS),
    "cc-by-sa": (("cc by sa", "creative commons attribution sharealike"), CC_VERSIONS),
    "cc-by-nd": (
        ("cc by nd", "creative commons attribution noderivatives"),
        CC_VERSIONS,
    ),
    "cc-by-nc": (
        ("cc by nc", "creative commons attribution noncommercial"),
        CC_VERSIONS,
    ),
    "cc-by-nc-sa": (("cc by nc sa",), CC_VERSIONS),
    "cc-by-nc-nd": (("cc by nc nd",), CC_VERSIONS),
}

# Phrases that distinguish a licence grant from a mere mention.
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "under the terms of",
)


def build_notice_phrases() -> dict[str, str]:
    """Build a mapping from each lower-case notice phrase to its licence label."""
    phrases = BASE_PHRASES | UNVERSIONED_PHRASES
    for family, (names, versions) in VERSIONED_LICENSES.items():
        phrases |= dict.fromkeys(names, family)
        phrases |= {
            f"{name} {prefix}{number.replace('.', ' ')}": f"{family}-{version}"
            for name in names
            for version in versions
            for prefix in ("", "v", "v ", "version ")
            for number in (version, version.removesuffix(".0"))
        }
    # Without a version, "cc by" more often refers to being copied on a message.
    del phrases["cc by"]
    return phrases


def get_usage_category(identifier: str) -> UsageCategory:
    """Look up a licence's usage category by the longest matching family prefix."""
    prefix = identifier.removesuffix("+")
    while prefix and prefix not in USAGE_BY_FAMILY:
        prefix = prefix.rpartition("-")[0]
    return USAGE_BY_FAMILY.get(prefix, UsageCategory.UNKNOWN)

"""Default templates for licence notice detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice with its ``label`` and matching thresholds.

    A matching passage must cover ``min_coverage`` of the notice's IDF weight, with each word within ``slack`` positions
    of its position in the notice, and contain all ``key_phrases`` verbatim. The defaults require an exact match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    min_coverage: float = 1.0
    slack: int = 0


def _build_notice_template(label: str, text: str, *key_phrases: str) -> LicenseTemplate:
    """Build a fuzzy-match template for a longer notice, since these are often reflowed or slightly reworded."""
    return LicenseTemplate(label, text, key_phrases, min_coverage=0.8, slack=3)


def _build_gnu_template(label: str, name: str, version: str) -> LicenseTemplate:
    text = (
        f"you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return _build_notice_template(label, text, f"GNU {name}", f"version {version}")


FAMILY_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)
"""Phrases that identify a licence family but not a specific variant or version."""

# Common references to public licences and the openings of their standard notices. Labels are lowercase SPDX identifiers.
NOTICES = (
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "Apache License 2.0"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mpl-2.0", "Mozilla Public License, Version 2.0"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    *(
        LicenseTemplate(f"cc-{terms}-4.0", f"CC {terms} 4.0")
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in (
            "apache-2.0",
            "bsd-2-clause",
            "bsd-3-clause",
            "gpl-2.0",
            "gpl-3.0",
            "isc",
            "mit",
            "mpl-2.0",
        )
    ),
    _build_gnu_template("gpl-2.0", "General Public License", "2"),
    _build_gnu_template("gpl-3.0", "General Public License", "3"),
    _build_gnu_template("lgpl-2.1", "Lesser General Public License", "2.1"),
    _build_gnu_template("lgpl-3.0", "Lesser General Public License", "3"),
    _build_gnu_template("agpl-3.0", "Affero General Public License", "3"),
    _build_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "free of charge",
        "without restriction",
    ),
    _build_notice_template(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
        "endorse or promote",
        "prior written permission",
    ),
    _build_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "with or without fee",
        "provided that",
    ),
    _build_notice_template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
        "2.0",
    ),
    _build_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered software",
        "public domain",
    ),
    _build_notice_template(
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 4.0",
    ),
)

"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One way to state the licence ``label``. Braces in ``text`` mark the mandatory phrases."""

    label: str
    text: str


# The shortest commonly used references to three licenses.
CORE_MENTIONS = (
    LicenseTemplate("mit", "{under the MIT license}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

# Names of common public licenses and the opening words of their standard notices.
DEFAULT_TEMPLATES = (
    *CORE_MENTIONS,
    LicenseTemplate("agpl-3", "{GNU Affero General Public License}, {version 3}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND 4.0}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("gpl-2", "{GNU General Public License}, {version 2}"),
    LicenseTemplate("gpl-3", "{GNU General Public License}, {version 3}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    LicenseTemplate("mpl-2", "{Mozilla Public License}, v. {2.0}"),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

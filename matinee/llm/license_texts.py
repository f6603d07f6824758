"""Phrases and notice templates that identify common licenses, mapped to their labels."""

# Short phrases that require an exact, word-for-word match.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of public licenses, and sentences from their standard notices.
TEMPLATES = {
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files (the Software), to deal in the Software without"
    " restriction": "mit",
    "License-Identifier: Apache-2.0": "apache-2",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except"
    " in compliance with the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "under the terms of the Eclipse Public License": "epl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC0 1.0 Universal": "cc0",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}

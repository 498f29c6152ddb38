"""Default category lists and sentinel values for a missing category or answer."""

UNKNOWN = "Unknown"
NOT_FOUND = "NOT FOUND"
ALL = "ALL"

# Contract types, in the order they are matched against a title.
CONTRACT_TYPES = (
    "Affiliate Agreement",
    "Agency Agreement",
    "Co-Branding Agreement",
    "Collaboration Agreement",
    "Consulting Agreement",
    "Development Agreement",
    "Distributor Agreement",
    "Endorsement Agreement",
    "Franchise Agreement",
    "Hosting Agreement",
    "IP Agreement",
    "Joint Venture Agreement",
    "License Agreement",
    "Maintenance Agreement",
    "Manufacturing Agreement",
    "Marketing Agreement",
    "Non-Compete Agreement",
    "Outsourcing Agreement",
    "Promotion Agreement",
    "Reseller Agreement",
    "Service Agreement",
    "Sponsorship Agreement",
    "Strategic Alliance Agreement",
    "Supply Agreement",
    "Transportation Agreement",
)

# Tracked clause types, in the order they are matched against a question.
CLAUSE_TYPES = (
    "Governing Law",
    "Termination For Convenience",
    "Non-Compete",
    "Change Of Control",
    "Assignment",
    "Indemnification",
    "Limitation Of Liability",
    "Intellectual Property Ownership",
)

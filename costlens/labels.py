"""Data-value labels and rule tables shared by the operators.

These strings appear inside result rows (not as column names), so users of
the original Portuguese dashboard see the same values. Every rule table here
is a default: the operators that use it accept a replacement.
"""

from __future__ import annotations

# Label values written into result rows.
OTHERS = "Outros"  # the folded remainder of a top-k list
NO_DATE = "Sem data"  # month label of undated cost rows
MISSING_SERVICE = "Serviço não informado"  # canonical service of a null name
UNKNOWN_SERVICE = "Serviço desconhecido"  # service of an empty cell in a generic export
UNKNOWN_PROVIDER = "UNKNOWN"
DEFAULT_CURRENCY = "USD"
NO_MONTH = "-"  # month field of a KPI row computed over no rows

# The providers every multi-cloud report always shows.
STANDARD_PROVIDERS = ("AWS", "OCI", "AZURE")

# Service categories: (category, substrings of the lower-cased service name).
# The first rule with a matching substring wins; names matching none are "other".
CATEGORY_RULES = (
    ("compute", ("ec2", "compute", "vm", "virtual machine", "eks", "lambda", "fargate", "oke", "instance",
                 "containers")),
    ("storage", ("s3", "storage", "ebs", "efs", "fsx", "glacier", "bucket", "object", "blob", "volume", "backup")),
    ("network", ("transfer", "bandwidth", "network", "direct connect", "cloudfront", "cdn", "route 53", "vpc", "nat",
                 "gateway")),
    ("managed", ("rds", "database", "sql", "dynamodb", "aurora", "redis", "elasticache", "managed", "api gateway",
                 "kubernetes", "queue")),
    ("managed", ("data", "analytics", "insight")),
    ("storage", ("log",)),
)
OTHER_CATEGORY = "other"

# Saving rules: (rule number, service label, impact, saving percent, category,
# case-sensitive substrings that must occur, substrings that must not, share threshold).
# A rule fires when the share of matching services is strictly above the threshold.
SAVING_RULES = (
    (1, "RDS", "alto", 20, "reserved_instances", ("RDS", "Relational Database"), (), 20.0),
    (2, "S3", "medio", 30, "storage_optimization", ("S3",), ("Glacier",), 15.0),
    (3, "Support", "medio", 50, "support_optimization", ("Support",), (), 5.0),
    (4, "EC2", "alto", 15, "compute_optimization", ("EC2",), (), 25.0),
)
# The concentration rule: the top service's rounded share above this fires it.
CONCENTRATION_RULE = (5, "alto", 10, "cost_concentration", 40.0)

# Portuguese month names in calendar order, as users write them in questions.
MONTH_NAMES = ("janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro",
               "novembro", "dezembro")

# Question routing: intent and the phrases that select it, first match wins.
QUESTION_INTENTS = (
    ("most_expensive", ("mais consumido", "mais caro", "maior custo", "maior gasto", "maior valor", "mais usado",
                        "mais utilizado")),
    ("most_frequent", ("maior frequencia", "mais frequente")),
    ("total", ("total", "soma")),
)
RECENT_WORDS = ("ultimos", "últimos", "recente")
DEFAULT_TRAILING_MONTHS = 3

"""JMX rules that map JVM platform MBeans to conventional names and base units. Others use snake-cased default names."""

from metricloom.options import JmxOptions, JmxRule

PROPERTY_VALUE = r'"(?:[^"\\]++|\\.)*+"|[^,=:"]*'


def _named_bean_pattern(bean_type: str) -> str:
    """Build a regex for a bean with only a type and a name, in either order. `$1$2` is the full name, quoted or not."""
    return rf"^java\.lang<(?:type={bean_type}, name=({PROPERTY_VALUE})|name=({PROPERTY_VALUE}), type={bean_type})>"


JVM_RULES = (
    JmxRule(
        _named_bean_pattern("MemoryPool") + "<Usage>(used|max):",
        name="jvm_memory_pool_$3_bytes",
        labels={"pool": "$1$2"},
        type="GAUGE",
        help="Size of a memory pool ($3)",
    ),
    JmxRule(
        _named_bean_pattern("GarbageCollector") + "<>CollectionTime:",
        name="jvm_gc_seconds_total",
        labels={"gc": "$1$2"},
        type="COUNTER",
        value_factor=0.001,
    ),
    JmxRule(
        _named_bean_pattern("GarbageCollector") + "<>CollectionCount:",
        name="jvm_gc_collections_total",
        labels={"gc": "$1$2"},
        type="COUNTER",
    ),
    JmxRule(
        r"^java\.lang<type=Threading><>(\w+):",
        name="jvm_threads_$1",
        type="GAUGE",
        snake_case=True,
    ),
    JmxRule(snake_case=True),
)
JVM_BEANS = JmxOptions(
    rules=JVM_RULES, lowercase_names=True, lowercase_label_names=True
)
